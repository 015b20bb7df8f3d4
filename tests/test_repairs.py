"""Test offset repair on a long synthetic document with many misaligned mentions."""

from spanloom.plans.quality import propose_offset_repairs
from tests.odd_corpus import write_tables
from tests.support import assert_same_rows


def test_offset_repair_does_not_copy_document_text_per_search(
    spark, settings, tmp_path
):
    # Simulate a large corpus: the search rows fit under the broadcast threshold, the text does not.
    settings({"spark.sql.autoBroadcastJoinThreshold": "500k"})
    gene_names = [f"G{n:04d}" for n in range(4_000)]
    text = " ".join([*map(str, range(200_000)), *gene_names])
    rows = [
        ("volume", "pubtator", "gene", 2**30, 2**30 + 5, n, f"orig={name}")
        for n, name in enumerate(gene_names)
    ]
    folder = write_tables(tmp_path, annotations=rows, doc_strings=[("volume", text)])
    repairs_df = propose_offset_repairs(spark, folder).select("orig", "new_start")
    assert_same_rows(repairs_df, [(name, text.rindex(name)) for name in gene_names])
