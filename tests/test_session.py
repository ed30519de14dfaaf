"""The shared folder of a local session that names none."""

import os
import subprocess
import sys

SCRIPT = """
import sys
from pyspark.sql import SparkSession
from vidpulse.session import saved, shared_dir
spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").getOrCreate()
spark.conf.get = lambda key, default=None: default
assert shared_dir(spark) == shared_dir(spark)
assert saved(spark.range(3), "numbers").count() == 3
"""


def test_local_session_without_the_setting():
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    done = subprocess.run([sys.executable, "-c", SCRIPT], cwd=root, env=os.environ | {"PYTHONPATH": root}, capture_output=True, text=True)
    assert done.returncode == 0, done.stderr[-2000:]
