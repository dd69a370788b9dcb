"""The command line cleans a folder once and then finds nothing left to do."""

from __future__ import annotations

from pathlib import Path

from paysift.__main__ import main

# Made-up batch lines for the test.
LINES = "#h|x\n1,2024-01-01 10:00:00,5,7,10.50,36000,0,0,0\n1,2024-01-01 10:00:00,5,7,10.5,36000,0,0,0\n"


def test_clean_directory_twice(spark, work_dir, capsys):
    root = Path(work_dir)
    (root / "raw").mkdir()
    (root / "raw" / "2024-01-01.txt").write_text(LINES)
    out = root / "clean"
    assert main(["clean-directory", str(root / "raw"), str(out)]) == 0
    assert spark.read.parquet(str(out / "2024-01-01.parquet")).count() == 1
    assert main(["clean-directory", str(root / "raw"), str(out)]) == 0
    assert "nothing to clean" in capsys.readouterr().out
    assert main(["clean-file", str(root / "raw" / "2024-01-01.txt"), str(out)]) == 0
