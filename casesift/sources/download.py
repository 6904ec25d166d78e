"""Download archives over HTTP(S) on the executors."""

import logging
import time
from collections.abc import Iterator
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.parse import urlsplit
from urllib.request import urlopen

from pyspark.sql import DataFrame

from casesift.tasks import flat_map, ship_module_to_executors

# Manifests are untrusted input and must not be able to point a task at local files.
SCHEMES = ("http", "https")
TIMEOUT_SECONDS = 60

# Default limit on concurrent connections, so that a large cluster does not overwhelm the host.
DEFAULT_CONNECTIONS = 8

# Backoff delay in seconds before each attempt, and the HTTP status codes to retry.
PAUSES = (0, 1, 2, 4, 8, 16)
TRANSIENT_STATUSES = (429, 500, 502, 503, 504)


def download(urls: DataFrame, connections: int = DEFAULT_CONNECTIONS) -> DataFrame:
    """Return `url` and `content` for each successful download, using at most `connections` concurrent tasks."""
    requests = urls.select("url").repartition(connections, "url")
    return flat_map(requests, _download, "url string, content binary")


def fetch(url: str) -> bytes | None:
    """Return a URL's response body, or None on a non-retryable error or once retries are exhausted."""
    for delay in PAUSES:
        time.sleep(delay)
        try:
            if urlsplit(url).scheme not in SCHEMES:
                raise ValueError("unsupported scheme")
            with urlopen(url, timeout=TIMEOUT_SECONDS) as response:
                return response.read()
        except (OSError, HTTPException, ValueError) as error:
            logging.getLogger("casesift.sources.download").warning(
                "could not fetch %s: %s", url, error
            )
            if not _is_transient(error):
                break
    return None


def _is_transient(error: Exception) -> bool:
    return (
        error.code in TRANSIENT_STATUSES
        if isinstance(error, HTTPError)
        else not isinstance(error, ValueError)
    )


def _download(url: str) -> Iterator[tuple]:
    if (content := fetch(url)) is not None:
        yield url, content


ship_module_to_executors(__name__)
