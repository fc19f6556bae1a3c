"""Batched calls to a language model, one client per partition, failures kept as values.

The caller passes a factory that builds a client on the executor; a client is
any callable taking a prompt and returning either a string or an iterable of
text chunks. Calls run inside ``mapInPandas`` so prompts stay distributed, and
a failing call becomes an ``error`` value instead of failing the task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T


def _collect_text(reply) -> str:
    if reply is None:
        return ""
    if isinstance(reply, str):
        return reply
    return "".join(chunk for chunk in reply if chunk)


def _call(client, prompt) -> tuple[str | None, str | None]:
    """(response, None) or (None, error text); a failed call is recorded, never fatal."""
    try:
        if prompt is None:
            raise ValueError("empty prompt")
        return _collect_text(client(prompt)), None
    except Exception as exc:
        return None, f"{type(exc).__name__}: {exc}"


def generate_text(prompts: DataFrame, client_factory: Callable[[], Callable[[str], object]],
                  prompt_col: str = "prompt", tasks: int = 32, concurrency: int = 1) -> DataFrame:
    """Add ``response`` and ``error`` columns by calling the model once per prompt row.

    The prompts are spread evenly over ``tasks`` tasks, whatever partitions they
    came in, and ``concurrency`` calls run at a time within each task (model calls wait on
    the network, so a few threads per task multiply throughput); replies keep
    the order of their prompts either way. The client must be safe to call
    from several threads when ``concurrency`` is above 1. Spark may retry a
    task, so callers that pay per call should write the result once (see
    ``write_table``) and reuse the written table.
    """
    schema = T.StructType(prompts.schema.fields + [T.StructField("response", T.StringType(), True),
                                                   T.StructField("error", T.StringType(), True)])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        client = client_factory()
        pool = ThreadPoolExecutor(max_workers=concurrency) if concurrency > 1 else None
        try:
            for batch in batches:
                texts = list(batch[prompt_col])
                if pool is None:
                    results = [_call(client, t) for t in texts]
                else:
                    results = list(pool.map(lambda t: _call(client, t), texts))
                out = batch.copy()
                out["response"] = [r for r, _ in results]
                out["error"] = [e for _, e in results]
                yield out
        finally:
            if pool is not None:
                pool.shutdown()

    return prompts.repartition(tasks).mapInPandas(run, schema)


class OfflineAdvisor:
    """A deterministic stand-in model for runs without a hosted model.

    It answers a hotspot prompt with four numbered strategies and a question
    with a short reply, both chosen by a hash of the prompt, so repeated runs
    give identical text.
    """

    STRATEGIES = (
        "**Targeted retention offer**: give high-risk subscribers a loyalty discount tied to a 6-month plan.",
        "**Network quality follow-up**: prioritise outage fixes and call back subscribers with open tickets.",
        "**Bundle right-sizing**: move heavy data users to a bundle that matches their usage.",
        "**Proactive recharge reminders**: nudge subscribers whose last recharge is overdue.",
        "**Contract upgrade**: offer annual contracts with a bonus to monthly subscribers.",
        "**Win-back for switchers**: match rival offers for subscribers holding a second SIM.",
    )

    def __call__(self, prompt: str) -> Iterable[str]:
        digest = int(hashlib.sha256(prompt.encode("utf-8")).hexdigest(), 16)
        if "four numbered" in prompt:
            picks = [self.STRATEGIES[(digest + i) % len(self.STRATEGIES)] for i in range(4)]
            return [f"{i + 1}. {text}\n" for i, text in enumerate(picks)]
        return ["Based on the headline facts, ", self.STRATEGIES[digest % len(self.STRATEGIES)]]


def offline_advisor() -> OfflineAdvisor:
    return OfflineAdvisor()
