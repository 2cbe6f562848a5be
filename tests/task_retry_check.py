"""Run by test_resilience.py in its own process: a session that retries
failed tasks, and a model whose Python worker dies on each task's first
attempt (a stand-in for a lost executor)."""

import os
import sys
import tempfile

from pyspark import TaskContext
from pyspark.sql import SparkSession

from briefkit.operators import inference


def dying_model(prompts, max_tokens):
    if TaskContext.get().attemptNumber() == 0:
        os._exit(1)  # the worker process disappears mid-task
    return [f"reply {p}" for p in prompts]


def main() -> None:
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark = (SparkSession.builder.master("local[4,2]").config("spark.ui.enabled", "false")
             .config("spark.ui.showConsoleProgress", "false")
             .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints")).getOrCreate())
    spark.sparkContext.setLogLevel("OFF")
    prompts = spark.createDataFrame([(i, f"p{i}") for i in range(200)], "id long, prompt string").repartition(4)
    replies = inference.ask_model(prompts, dying_model, 10, os.path.join(scratch, "store"))
    rows = replies.collect()
    ids = sorted(r["id"] for r in rows)
    ok = ids == list(range(200)) and all(r["reply"] == f"reply p{r['id']}" and r["error"] is None for r in rows)
    print("RESULT", "ok" if ok else f"bad {len(rows)}")
    spark.stop()
    sys.exit(0 if ok else 1)


if __name__ == "__main__":
    main()
