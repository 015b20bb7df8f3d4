"""Test that the README example for ``spanloom.llm`` stays in sync with the code."""

import re
from pathlib import Path

from spanloom.llm.queries import BYTE_PAIR_FILE, read_table, tokenizer_file
from tests.test_readme import README_TEXT


def test_readme_example_runs(spark, data_dir, tmp_path):
    smallest_data_dir = str(Path(data_dir).with_name("sf0.001"))
    namespace = {
        "spark": spark,
        "docs": read_table(spark, smallest_data_dir, "documents"),
        "labels": read_table(spark, smallest_data_dir, "labels"),
        "good_dir": str(tmp_path / "good"),
        "tokenizer_path": tokenizer_file(BYTE_PAIR_FILE),
    }
    exec(
        re.search(
            r"```python\n(from spanloom\.llm.*?)```", README_TEXT, re.DOTALL
        ).group(1),
        namespace,
    )
    seq_lengths = [len(row.ids) // 4 for row in namespace["sequences"].collect()]
    assert max(seq_lengths) <= 2048 and sum(seq_lengths) > 0.95 * 2048 * len(
        seq_lengths
    )
