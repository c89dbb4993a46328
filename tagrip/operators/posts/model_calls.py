"""Call a pluggable language model from Spark tasks.

A model is any picklable, thread-safe callable that takes a Request and returns the reply text. A
call that exhausts its retries records an error on its row without failing the job.
"""

import json
import os
import time
import urllib.request
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagrip.operators.expand import repartition_by_keys


@dataclass(frozen=True)
class Request:
    """A single model request. If ``schema`` is set, the reply must be JSON that conforms to it."""

    instructions: str
    text: str
    temperature: float
    schema: dict[str, Any] | None = None


Model = Callable[[Request], str]


@dataclass(frozen=True)
class CallPolicy:
    """Concurrency and retry settings for model calls.

    At most ``tasks * threads`` calls run concurrently; if ``tasks`` is unset, cluster parallelism
    applies. A call that raises is retried up to ``retries`` times with exponential backoff.
    """

    tasks: int | None = None
    threads: int = 4
    retries: int = 2
    first_pause_seconds: float = 1.0

    def shared_out(self, df: DataFrame, *keys: str) -> DataFrame:
        """Repartition by key. Call latency dominates the cost per row, so partitions are not sized by bytes."""
        return (
            df.repartition(self.tasks, *keys)
            if self.tasks
            else repartition_by_keys(df, *keys)
        )

    def call(self, model: Model, request: Request) -> tuple[str | None, str | None]:
        """Call the model with retries and return (trimmed reply, None) or (None, last error)."""
        for attempt in range(self.retries + 1):
            time.sleep(self.first_pause_seconds * 2 ** (attempt - 1) if attempt else 0)
            try:
                return _sanitise_utf8(model(request).strip()), None
            except Exception as error:
                last_error = _sanitise_utf8(f"{type(error).__name__}: {error}")
        return None, last_error


@dataclass(frozen=True)
class ChatEndpoint:
    """HTTP client for a model served through a chat-completions API."""

    url: str
    model_name: str
    api_key: str | None = field(default=None, repr=False)
    timeout_seconds: float = 120.0

    def __call__(self, request: Request) -> str:
        messages = [
            {"role": "system", "content": request.instructions},
            {"role": "user", "content": request.text},
        ]
        payload = {
            "model": self.model_name,
            "messages": messages,
            "temperature": request.temperature,
        }
        if request.schema:
            payload["response_format"] = {
                "type": "json_schema",
                "json_schema": {"name": "reply", "schema": request.schema},
            }
        http_request = urllib.request.Request(
            self.url, json.dumps(payload).encode(), {"Content-Type": "application/json"}
        )
        if self.api_key:
            http_request.add_unredirected_header(
                "Authorization", f"Bearer {self.api_key}"
            )
        with urllib.request.urlopen(
            http_request, timeout=self.timeout_seconds
        ) as response:
            return json.load(response)["choices"][0]["message"]["content"]


def get_configured_model() -> ChatEndpoint | None:
    """Return the endpoint configured by TAGRIP_MODEL_URL, TAGRIP_MODEL_NAME and optional TAGRIP_MODEL_KEY, or None."""
    url = os.getenv("TAGRIP_MODEL_URL")
    name = os.getenv("TAGRIP_MODEL_NAME")
    return (
        ChatEndpoint(url, name, os.getenv("TAGRIP_MODEL_KEY")) if url and name else None
    )


def with_model_replies(
    requests: DataFrame,
    model: Model,
    policy: CallPolicy,
    temperature: float,
    schema: dict[str, Any] | None = None,
) -> DataFrame:
    """Replace ``system_text`` and ``user_text`` with the trimmed reply ``body``, or an ``error`` on failure."""
    prompt_cols = ["system_text", "user_text"]

    def call_model(
        instructions: pa.StringScalar, text: pa.StringScalar
    ) -> tuple[str | None, str | None]:
        return policy.call(
            model, Request(instructions.as_py(), text.as_py(), temperature, schema)
        )

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(policy.threads) as pool:
            for batch in filter(len, batches):
                results = pool.map(call_model, *batch.select(prompt_cols).columns)
                bodies, errors = (
                    pa.array(values, pa.string()) for values in zip(*results)
                )
                yield batch.drop_columns(prompt_cols).append_column(
                    "body", bodies
                ).append_column("error", errors)

    template_df = requests.drop(*prompt_cols).withColumns(
        dict.fromkeys(("body", "error"), F.lit(None).cast("string"))
    )
    return requests.mapInArrow(process_batches, template_df.schema)


def _sanitise_utf8(text: str) -> str:
    return text.encode(errors="replace").decode()
