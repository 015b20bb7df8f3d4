"""Test WARC I/O and fixity audits using synthetic pages and deliberately corrupted replicas."""

import gzip
import random
import re
import shutil
from datetime import UTC, datetime
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from spanloom.llm.fixity import MerkleForest
from spanloom.llm.warc import build_page_record, read_warc_spans, write_archive
from tests.llm.corpora import EDGE_CASE_TEXTS, random_prose
from tests.support import assert_same_rows, create_df

PAGE_SCHEMA = "page_id BIGINT, url STRING, html STRING"
DATE = datetime(2024, 3, 1, tzinfo=UTC)


def read_warc_records(path) -> list[tuple[str, str]]:
    """Return each record's target URI and content block, delimited by its Content-Length."""
    remaining = gzip.decompress(path.read_bytes())
    records = []
    while remaining:
        header, _, remaining = remaining.partition(b"\r\n\r\n")
        fields = dict(re.findall(r"\r\n([\w-]+): ([^\r]*)", header.decode()))
        length = int(fields["Content-Length"])
        assert (
            header.startswith(b"WARC/1.1\r\n")
            and remaining[length : length + 4] == b"\r\n\r\n"
        )
        records.append((fields["WARC-Target-URI"], remaining[:length].decode()))
        remaining = remaining[length + 4 :]
    return records


def test_edge_case_pages_round_trip_and_identical_replicas_compare_only_roots(
    spark, tmp_path
):
    bodies = [
        *EDGE_CASE_TEXTS,
        "\r\n\r\nWARC/1.1\r\n",
        random_prose(random.Random(1), 900_000),
        "x",
    ]
    rows = [(1, "http://example.org/a b\r\n", html) for html in bodies] + [
        (None, None, None)
    ]
    pages = (
        create_df(spark, rows, PAGE_SCHEMA).repartition(2).withColumn("file", F.lit(0))
    )
    replica_dirs = {"a": tmp_path / "a 100%", "b": tmp_path / "b"}
    manifest = write_archive(pages, str(replica_dirs["a"])).collect()
    expected = [("http://example.org/a%20b%0D%0A", html or "") for html in bodies]
    actual = [
        record
        for row in manifest
        for record in read_warc_records(replica_dirs["a"] / row.file)
    ]
    assert_same_rows(actual, [*expected, ("about:blank", "")])
    with pytest.raises(FileExistsError):
        write_archive(pages, str(replica_dirs["a"]))

    shutil.copytree(*replica_dirs.values())
    forest = MerkleForest.build(
        spark, {name: str(path) for name, path in replica_dirs.items()}
    )
    assert forest.levels[-1].filter("is_sound").count() == 2 * len(rows)
    assert [level.count() for level in forest.descent()] == [2, 0, 0, 0, 0, 0]
    assert forest.audit().collect() == []


def test_spans_cover_entire_file_for_any_corruption_offset(tmp_path):
    records = [
        build_page_record(page_id, f"urn:{page_id}", "some text", DATE)
        for page_id in range(3)
    ]
    path = tmp_path / "pages.warc.gz"
    for offset in range(len(records[1])):
        for corrupted in (
            records[1][:offset],
            records[1][:offset] + b"\x1f\x8b\x08" + records[1][offset:],
        ):
            path.write_bytes(records[0] + corrupted + records[2])
            spans = list(read_warc_spans(path.as_uri()))
            assert [span.offset for span in spans] + [path.stat().st_size] == list(
                accumulate((span.length for span in spans), initial=0)
            )
            assert (spans[0].target_uri, spans[-1].target_uri) == ("urn:0", "urn:2")


def test_audit_locates_each_corruption_type_and_prunes_matching_subtrees(
    spark, as_on_a_cluster, tmp_path
):
    rng = random.Random(2)
    records = [
        build_page_record(n, f"urn:{n}", random_prose(rng, 400), DATE)
        for n in range(1_000)
    ]
    offsets = list(accumulate(map(len, records), initial=0))
    intact = {
        "big": records,
        **{name: records[:3] for name in ("cut", "swap", "gap", "x/tie")},
    }
    corrupted = records[700][:50] + bytes([records[700][50] ^ 4]) + records[700][51:]
    replicas = {
        "a": intact
        | {"swap": [*records[:2], records[9]], "x/tie": [*records[:2], records[8]]},
        "b": intact
        | {"big": [*records[:700], corrupted, *records[701:]], "cut": records[:2]},
        "c": intact | {"gap": [*records[:2], b"junk", records[2]], "x/tie": []},
    }
    for replica, files in replicas.items():
        (tmp_path / replica / "x").mkdir(parents=True)
        for name, chunks in files.items():
            (tmp_path / replica / f"{name}.warc.gz").write_bytes(b"".join(chunks))
    forest = MerkleForest.build(
        spark, {name: str(tmp_path / name) for name in replicas}
    )
    expected = [
        ("b", "big.warc.gz", offsets[700], "damaged", "urn:700", "a"),
        ("b", "cut.warc.gz", offsets[2], "missing", "urn:2", "a"),
        ("a", "swap.warc.gz", offsets[2], "altered", "urn:2", "b"),
        ("c", "gap.warc.gz", offsets[2], "damaged", "urn:2", "a"),
        *(
            (replica, "gap.warc.gz", offsets[2] + 4, "moved", "urn:2", "c")
            for replica in "ab"
        ),
        *(
            (replica, "x/tie.warc.gz", offsets[2], "disputed", "urn:8", None)
            for replica in "ab"
        ),
        *(
            ("c", "x/tie.warc.gz", offsets[n], "missing", f"urn:{n}", "a")
            for n in range(2)
        ),
        ("c", "x/tie.warc.gz", offsets[2], "missing", "urn:8", None),
    ]
    assert_same_rows(forest.audit().drop("length", "record_id"), expected)
    assert forest.descent()[-1].count() < 0.1 * forest.levels[-1].count()


def test_empty_archives(spark, tmp_path):
    assert (
        write_archive(create_df(spark, [], PAGE_SCHEMA), str(tmp_path / "a")).collect()
        == []
    )
    forest = MerkleForest.build(spark, {"a": str(tmp_path / "a"), "b": str(tmp_path)})
    assert forest.audit().collect() == []
