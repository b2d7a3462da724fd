"""Job folders of a session without spark.checkpoint.dir."""

import os
import subprocess
import sys

SCRIPT = """
import sys
from pyspark.sql import SparkSession
from gridtally.plans import landed
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").getOrCreate()
print("ROWS", landed.validate_landed_readings(spark, sys.argv[1]).count())
"""


def test_local_session_gets_a_temporary_folder(small_tables):
    top = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    done = subprocess.run([sys.executable, "-c", SCRIPT, small_tables], cwd=top, capture_output=True, text=True, timeout=300)
    assert "ROWS " in done.stdout, done.stderr[-2000:]
