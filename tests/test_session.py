"""Jobs run in a session whose configuration names no shared folder."""

import os
import subprocess
import sys
from pathlib import Path

import pytest

from tessera.session import remove_made, run_dir

PLAIN = """
import sys
from tessera.plans import retail
from tessera.session import local_session, shared_dir

spark = local_session(cores="2")
assert spark.conf.get("spark.checkpoint.dir", None) is None
assert retail.retail_top_customers(spark, sys.argv[1]).count() > 0
assert shared_dir(spark) == shared_dir(spark)
"""


def test_plain_session_writes_intermediate_tables(sf0001, tmp_path):
    root = str(Path(__file__).resolve().parent.parent)
    env = os.environ | {"SPARK_CONF_DIR": str(tmp_path), "PYTHONPATH": os.pathsep.join([root, os.environ.get("PYTHONPATH", "")])}
    done = subprocess.run([sys.executable, "-c", PLAIN, sf0001], env=env, capture_output=True, text=True, timeout=300)
    assert done.returncode == 0, done.stderr[-2000:]


def test_only_folders_of_this_run_are_removed(spark, tmp_path):
    path = run_dir(spark, "kept")
    spark.range(3).write.parquet(path)
    remove_made(spark, path)
    spark.range(3).write.parquet(path)  # the place is free again
    with pytest.raises(ValueError):
        remove_made(spark, path)
    with pytest.raises(ValueError):
        remove_made(spark, str(tmp_path))
