"""Client for an embedding model served over HTTP."""

import json
import os
import random
import time
from collections.abc import Callable
from dataclasses import dataclass
from http import HTTPStatus
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.request import Request, urlopen

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

HOSTED_DIMENSION = 1536

_INPUT_ERROR_STATUSES = {
    HTTPStatus.BAD_REQUEST,
    HTTPStatus.REQUEST_ENTITY_TOO_LARGE,
    HTTPStatus.UNPROCESSABLE_ENTITY,
}
_CONFIG_ERROR_STATUSES = {
    HTTPStatus.UNAUTHORIZED,
    HTTPStatus.FORBIDDEN,
    HTTPStatus.NOT_FOUND,
}
_TIMEOUT_SECONDS = 120


def _send_request(request: Request) -> bytes:
    with urlopen(request, timeout=_TIMEOUT_SECONDS) as response:
        return response.read()


@dataclass(frozen=True)
class HostedEmbedder:
    """Posts `{"model": name, "input": [texts]}` and parses `{"data": [{"index", "embedding"}]}`.

    Executors read the API key from the environment variable named by `key_variable`, so it never
    appears in a query plan. Transient errors are retried with exponential backoff, and texts that
    still fail get a NaN vector. Authentication errors and 404 responses fail the job.
    """

    url: str
    name: str
    dimension: int = HOSTED_DIMENSION
    key_variable: str = "EMBEDDING_API_KEY"
    texts_per_call: int = 64
    attempts: int = 6
    first_pause_seconds: float = 1.0
    send: Callable[[Request], bytes] = _send_request

    @classmethod
    def from_settings(cls, spark: SparkSession) -> "HostedEmbedder | None":
        """The model that `spark.noteloom.embedding.url`, `.model` and `.dimension` name, if any."""
        url = spark.conf.get("spark.noteloom.embedding.url", None)
        if not url:
            return None
        dimension = spark.conf.get(
            "spark.noteloom.embedding.dimension", str(HOSTED_DIMENSION)
        )
        return cls(
            url, spark.conf.get("spark.noteloom.embedding.model"), int(dimension)
        )

    def embed(self, texts: pa.StringArray) -> np.ndarray:
        offsets = range(0, len(texts), self.texts_per_call)
        batches = (
            texts.slice(offset, self.texts_per_call).to_pylist() for offset in offsets
        )
        return np.concatenate([self._embed_call(batch) for batch in batches])

    def _embed_call(self, texts: list[str]) -> np.ndarray:
        for attempt in range(self.attempts):
            if attempt:
                time.sleep(
                    self.first_pause_seconds
                    * 2 ** (attempt - 1)
                    * random.uniform(0.5, 1.5)
                )
            try:
                return self._read_answer(self.send(self._request(texts)), len(texts))
            except HTTPError as error:
                if error.code in _CONFIG_ERROR_STATUSES:
                    raise
                if error.code in _INPUT_ERROR_STATUSES:
                    return self._isolate_refused(texts)
            except (OSError, HTTPException):
                continue
        return self._failed(len(texts))

    def _isolate_refused(self, texts: list[str]) -> np.ndarray:
        """Bisect and retry a rejected batch so that only the invalid texts get NaN vectors."""
        if len(texts) == 1:
            return self._failed(1)
        mid = len(texts) // 2
        return np.concatenate(
            [self._embed_call(texts[:mid]), self._embed_call(texts[mid:])]
        )

    def _request(self, texts: list[str]) -> Request:
        body = json.dumps({"model": self.name, "input": texts}).encode()
        request = Request(self.url, body, {"Content-Type": "application/json"})
        if api_key := os.environ.get(self.key_variable):
            request.add_unredirected_header("Authorization", f"Bearer {api_key}")
        return request

    def _read_answer(self, response_body: bytes, count: int) -> np.ndarray:
        vectors = self._failed(count)
        try:
            items = json.loads(response_body)["data"]
            embeddings = {
                range(count)[item["index"]]: list(item["embedding"]) for item in items
            }
        except (ValueError, LookupError, TypeError) as error:
            raise HTTPException(
                f"{self.name} sent something other than vectors"
            ) from error
        for index, vector in embeddings.items():
            if len(vector) != self.dimension:
                raise ValueError(
                    f"{self.name} does not give vectors of {self.dimension} numbers"
                )
            vectors[index] = vector
        return vectors

    def _failed(self, count: int) -> np.ndarray:
        return np.full((count, self.dimension), np.nan, dtype=np.float32)
