"""Tests that the Python examples in the README run as written."""

import re
from pathlib import Path


def test_readme_examples_run(spark, sample_dir, tmp_path, capsys):
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    examples = re.findall(r"```python\n(.*?)```", readme, re.DOTALL)
    exec("\n".join(examples), {"data_dir": sample_dir, "out_dir": str(tmp_path)})

    stdout = capsys.readouterr().out
    assert all(
        column in stdout
        for column in ("gap_closed", "reason", "std_error", "obs_high", "mean_error")
    )
