"""Model replies survive a Python worker lost in the middle of a task."""

import os
import subprocess
import sys

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def test_lost_worker_is_retried_without_duplicate_replies():
    env = dict(os.environ, PYTHONPATH=ROOT + os.pathsep + os.environ.get("PYTHONPATH", ""))
    done = subprocess.run([sys.executable, "-m", "tests.task_retry_check"], cwd=ROOT, env=env,
                          capture_output=True, text=True, timeout=600)
    assert "RESULT ok" in done.stdout, done.stdout[-2000:] + done.stderr[-2000:]
