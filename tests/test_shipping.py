"""Functions that run in tasks reach executors that do not have the package."""

import subprocess
import sys

import pytest
from pyspark import cloudpickle

from ecotable.llm import suffix
from ecotable.operators import neighbors


@pytest.mark.parametrize("function", [neighbors._near, suffix.suffix_array])
def test_functions_travel_by_value(function, tmp_path):
    (tmp_path / "function").write_bytes(cloudpickle.dumps(function))
    load = "import pickle, sys; pickle.load(open(sys.argv[1], 'rb'))"
    subprocess.run([sys.executable, "-I", "-c", load, str(tmp_path / "function")], cwd=tmp_path, check=True)
