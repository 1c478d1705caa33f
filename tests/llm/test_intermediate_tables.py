"""Intermediate tables last as long as the application that wrote them."""

import os
import subprocess
import sys
import time
from pathlib import Path

JOB = """
import os, sys
from quarry.llm.common import written
from quarry.session import build_session
spark = build_session("short", "local[1]", 1, {"spark.checkpoint.dir": sys.argv[1]})
assert written(spark.range(5), "numbers").count() == 5 and os.listdir(sys.argv[1] + "/quarry")
"""


def test_intermediate_tables_go_with_their_application(tmp_path):
    (tmp_path / "quarry").mkdir()
    (tmp_path / "quarry" / "of-another-run").write_text("kept")
    subprocess.run([sys.executable, "-c", JOB, str(tmp_path)], check=True, env=os.environ | {"PYTHONPATH": str(Path(__file__).parents[2])})
    end = time.time() + 30  # the JVM ends shortly after Python
    while len(os.listdir(tmp_path / "quarry")) > 1 and time.time() < end:
        time.sleep(0.2)
    assert os.listdir(tmp_path / "quarry") == ["of-another-run"]
