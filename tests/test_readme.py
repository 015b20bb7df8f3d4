"""Check that the README stays in sync with the code."""

import re
from pathlib import Path

from spanloom.catalog import discover_queries
from spanloom.plans.scenarios import cell_lines_in_target_sentences

README_TEXT = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")


def test_first_readme_example_runs(spark, data_dir):
    namespace = {"spark": spark, "data_dir": data_dir}
    exec(re.search(r"```python\n(.*?)```", README_TEXT, re.DOTALL).group(1), namespace)
    n_total = cell_lines_in_target_sentences(spark, data_dir).first().n_total
    assert namespace["cell_lines"].count() == n_total


def test_every_job_is_listed():
    assert [name for name in discover_queries() if f"`{name}`" not in README_TEXT] == []
