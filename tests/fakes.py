"""A fake embedding endpoint that runs in-process and makes no network calls."""

import json
from collections.abc import Sequence
from pathlib import Path
from urllib.error import HTTPError
from urllib.request import Request

from noteloom.functions.hosted_embedder import HostedEmbedder


def make_hosted_embedder(
    dimension: int = 64, log: Path | None = None, errors: Sequence[int] = ()
) -> HostedEmbedder:
    """Build a fake embedder that fills each vector with the length of its text.

    The first requests fail with the HTTP status codes in `errors`. After that, any request with a
    text containing 'refuse' fails with HTTP 400.
    """
    pending_errors = list(errors)

    def send(request: Request) -> bytes:
        texts = json.loads(request.data)["input"]
        if pending_errors or any("refuse" in text for text in texts):
            raise HTTPError(
                request.full_url,
                pending_errors.pop(0) if pending_errors else 400,
                "",
                None,
                None,
            )
        if log:
            with log.open("a") as file:
                file.write("".join(f"{text}\n" for text in texts))
        data = [
            {"index": i, "embedding": [len(text)] * dimension}
            for i, text in enumerate(texts)
        ]
        return json.dumps({"data": data[::-1]}).encode()

    url = "https://example.invalid"
    return HostedEmbedder(url, "fake", dimension, first_pause_seconds=0, send=send)
