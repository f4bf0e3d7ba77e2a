import os
import sys

import pytest

os.environ.setdefault("TZ", "UTC")
ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)
os.environ["PYTHONPATH"] = ROOT + os.pathsep + os.environ.get("PYTHONPATH", "")


@pytest.fixture(scope="session")
def spark():
    import tempfile

    from adresreg.session import build_session

    scratch = tempfile.mkdtemp(prefix="adresreg-test-")
    session = build_session("local[4]", "adresreg-tests", 4, {"spark.checkpoint.dir": scratch})
    yield session
    session.stop()
