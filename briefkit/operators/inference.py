"""Batch inference with a caller-supplied model.

A model is any callable ``model(prompts: list[str], max_tokens: int)``
returning one reply per prompt.  An item may be an ``Exception`` (or None)
when that call failed.  The runner sends Arrow batches to the model from
``mapInPandas`` tasks, so the number of concurrent calls is bounded by the
number of partitions.  If a whole batch call raises, each prompt of the batch
is retried alone so that one bad prompt does not fail its neighbours.

No reply is paid for twice.  Replies are kept in the shared checkpoint folder
under the prompt they answer, per model and reply cap.  A run sends only
prompts without a kept reply.  Each batch's replies are written the moment they
arrive, so a task that is repeated after a lost worker finds them; calls that
were cut off before they answered, and failed calls, are made again.
"""

from __future__ import annotations

import hashlib
import json
import sys
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from briefkit.sources import versions
from briefkit.sources.files import read_small, write_small

Model = Callable[[list, int], list]
ANSWERS = T.StructType([T.StructField("key", T.StringType()), T.StructField("reply", T.StringType()),
                        T.StructField("error", T.StringType())])


def _call_model(model: Model, prompts: list[str], max_tokens: int) -> tuple[list, list]:
    try:
        answers = list(model(prompts, max_tokens))
        if len(answers) != len(prompts):
            raise ValueError(f"model returned {len(answers)} replies for {len(prompts)} prompts")
    except Exception:
        answers = []
        for prompt in prompts:
            try:
                answers.append(list(model([prompt], max_tokens))[0])
            except Exception as exc:
                answers.append(exc)
    replies, errors = [], []
    for answer in answers:
        if isinstance(answer, BaseException):
            replies.append(None)
            errors.append(f"{type(answer).__name__}: {answer}")
        elif answer is None:
            replies.append(None)
            errors.append("model returned no reply")
        else:
            replies.append(str(answer).strip())
            errors.append(None)
    return replies, errors


def _answers_to(prompts: list[str], keys: list[str], model: Model, max_tokens: int, received: str) -> tuple[list, list]:
    """Replies and errors per prompt; replies received by an earlier attempt are read back."""
    path = f"{received}/{hashlib.sha1(''.join(keys).encode()).hexdigest()}.json"
    known = json.loads(read_small(path) or b"{}")
    wanted = [at for at, key in enumerate(keys) if key not in known]
    replies, errors = [known.get(key) for key in keys], [None] * len(keys)
    if wanted:
        for at, reply, error in zip(wanted, *_call_model(model, [prompts[at] for at in wanted], max_tokens)):
            replies[at], errors[at] = reply, error
        write_small(path, json.dumps({key: reply for key, reply in zip(keys, replies) if reply is not None}).encode())
    return replies, errors


def ask_model(prompts: DataFrame, model: Model, max_tokens: int, store: str,
              prompt_col: str = "prompt") -> DataFrame:
    """Input columns plus ``reply`` and ``error``.  Replies are kept below
    ``store``, which later runs may share; each different prompt is sent once."""
    spark = prompts.sparkSession
    name = f"{getattr(model, '__module__', '')}.{getattr(model, '__qualname__', type(model).__name__)}:{max_tokens}"
    base = f"{store.rstrip('/')}/{hashlib.sha1(name.encode()).hexdigest()[:12]}"
    key = F.sha2(F.coalesce(F.col(prompt_col), F.lit("")), 256)
    kept = versions.versions(spark, f"{base}/answers")
    known = (spark.read.schema(ANSWERS).parquet(*[versions.version_path(f"{base}/answers", n) for n in kept]) if kept
             else spark.createDataFrame([], ANSWERS)).where(F.col("reply").isNotNull())
    asked = (prompts.select(key.alias("key"), F.coalesce(F.col(prompt_col), F.lit("")).alias("text"))
             .dropDuplicates(["key"]).join(known, "key", "left_anti"))
    received = f"{base}/received"

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if not batch.empty:
                replies, errors = _answers_to(batch["text"].tolist(), batch["key"].tolist(), model, max_tokens, received)
                yield pd.DataFrame({"key": batch["key"], "reply": replies, "error": errors})

    path = versions.write_version(asked.sortWithinPartitions("key").mapInPandas(run, ANSWERS), f"{base}/answers",
                                  kept[-1] + 1 if kept else 0)
    answers = known.unionByName(spark.read.schema(ANSWERS).parquet(path))
    return (prompts.withColumn("_key", key).join(answers.withColumnRenamed("key", "_key"), "_key", "left").drop("_key"))


def summarise_articles(prompts: DataFrame, model: Model, store: str, max_tokens: int = 100) -> DataFrame:
    """``(article_id, reply, error)`` for ``(article_id, prompt)`` rows,
    normally after the news filters and deduplication, so that only the
    surviving articles cost a model call."""
    return ask_model(prompts.select("article_id", "prompt"), model, max_tokens, store).select(
        "article_id", "reply", "error")


def summarise_trends(prompts: DataFrame, model: Model, store: str, max_tokens: int = 180) -> DataFrame:
    """``(as_of, prompt, reply, error)`` for ``(as_of, prompt)`` rows."""
    return ask_model(prompts.select("as_of", "prompt"), model, max_tokens, store).select(
        "as_of", "prompt", "reply", "error")


def offline_summary_model(prompts: list[str], max_tokens: int) -> list[str]:
    """A deterministic stand-in for the summary model, for dry runs without
    network access.  It does not read the text: it answers 'Not relevant.'
    when the prompt length is a multiple of 4 and otherwise 'Summary '
    followed by the prompt's MD5 digest, so every prompt change shows."""
    return ["Not relevant." if len(p) % 4 == 0
            else "Summary " + hashlib.md5(p.encode("utf-8")).hexdigest() for p in prompts]


def offline_narrative_model(prompts: list[str], max_tokens: int) -> list[str]:
    """Deterministic stand-in for the trend narrative: 'Summary ' + MD5."""
    return ["Summary " + hashlib.md5(p.encode("utf-8")).hexdigest() for p in prompts]


def one_word_model(prompts: list[str], max_tokens: int) -> list[str]:
    """Stand-in that answers every prompt alike, so that every article counts as relevant."""
    return ["Summary."] * len(prompts)


# Python workers may not have this package installed; ship this module's
# functions (the runner and the offline models) by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
