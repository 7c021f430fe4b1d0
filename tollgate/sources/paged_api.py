"""A parallel reader for a paginated JSON API, as a PySpark Python Data Source.

The Spark driver fetches page 1 to learn ``meta.total_pages``; the remaining pages
are split into ranges, one input partition per range, and executors fetch
their pages with the retry policy:

* up to ``max_attempts`` attempts per page, each with a timeout;
* 429, 5xx, any other error status, an unparseable body and transport
  errors are retried after an exponential wait
  (``base_delay`` doubled per attempt, clamped to ``max_delay``);
* 401 fails the page at once (a bad key does not get better by retrying);
* a page that still fails is kept as a row with ``ok = false`` and counted,
  and the scan goes on.

Each output row is one page: ``url, page, ok, attempts, status, body``.
Several endpoints (for example one per shard) can be read in one scan.  The API
key is read on the executors from an environment variable whose *name* is
passed (set it in the executors' environment, e.g. ``spark.executorEnv.<name>``
or the cluster's secret store), so the key never appears in options, plans or
logs.  The number of partitions bounds the request rate against a
rate-limited source.

``fetch(url, params, headers, timeout) -> (status, body)`` is pluggable;
the default uses ``urllib``.  This module imports nothing from the rest of
the package so that Spark can ship it to Python workers by value.
"""

from __future__ import annotations

import json
import os
import sys
import time
import urllib.error
import urllib.parse
import urllib.request
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

PAGE_SCHEMA = "url STRING, page INT, ok BOOLEAN, attempts INT, status INT, body STRING"
UNAUTHORIZED = 401
ATTEMPT_HEADER = "X-Request-Attempt"


def http_fetch(url: str, params: dict, headers: dict, timeout: float):
    """GET ``url`` with query ``params``; returns ``(status, body)``, status None on a transport error."""
    full = f"{url}?{urllib.parse.urlencode(params)}"
    request = urllib.request.Request(full, headers=headers)
    try:
        with urllib.request.urlopen(request, timeout=timeout) as response:
            return response.status, response.read().decode("utf-8", errors="replace")
    except urllib.error.HTTPError as err:
        return err.code, err.read().decode("utf-8", errors="replace")
    except (urllib.error.URLError, TimeoutError, OSError):
        return None, None


@dataclass
class RetryPolicy:
    max_attempts: int = 5
    base_delay: float = 2.0
    max_delay: float = 30.0
    timeout: float = 30.0

    def wait(self, attempt: int) -> float:
        return min(self.max_delay, max(self.base_delay, self.base_delay * (2 ** (attempt - 1))))


def fetch_page(fetch, url: str, page: int, page_size: int, headers: dict, policy: RetryPolicy):
    """One page under the retry policy: ``(page, ok, attempts, status, body)``."""
    status = body = None
    for attempt in range(1, policy.max_attempts + 1):
        sent = dict(headers, **{ATTEMPT_HEADER: str(attempt)})
        status, body = fetch(url, {"page": page, "limit": page_size}, sent, policy.timeout)
        if status == 200 and _is_object(body):
            return page, True, attempt, status, body
        if status == UNAUTHORIZED:
            return page, False, attempt, status, body
        if attempt < policy.max_attempts and policy.base_delay > 0:
            time.sleep(policy.wait(attempt))
    return page, False, policy.max_attempts, status, body


def _is_object(body) -> bool:
    if not body:
        return False
    try:
        return isinstance(json.loads(body), dict)
    except ValueError:
        return False


class PageRange(InputPartition):
    def __init__(self, url: str, first: int, last: int):
        self.url = url
        self.first = first
        self.last = last


class PagedApiReader(DataSourceReader):
    def __init__(self, options, fetch):
        self.urls = json.loads(options["urls"])
        self.page_size = int(options.get("page_size", 100))
        self.pages_per_partition = int(options.get("pages_per_partition", 10))
        self.max_partitions = int(options.get("max_partitions", 8))
        self.key_env = options.get("api_key_env")
        self.key_header = options.get("api_key_header", "X-API-Key")
        self.policy = RetryPolicy(
            int(options.get("max_attempts", 5)), float(options.get("base_delay", 2.0)),
            float(options.get("max_delay", 30.0)), float(options.get("timeout", 30.0)),
        )
        self.fetch = fetch

    def _headers(self) -> dict:
        headers = {"Accept": "application/json"}
        if self.key_env:
            headers[self.key_header] = os.environ.get(self.key_env, "")
        return headers

    def _total_pages(self, url: str) -> int:
        """Page 1 tells how many pages there are; a failed page 1 leaves just that page."""
        first = fetch_page(self.fetch, url, 1, self.page_size, self._headers(), self.policy)
        if first[1]:
            meta = json.loads(first[4]).get("meta") or {}
            value = meta.get("total_pages")
            if isinstance(value, int) and not isinstance(value, bool) and value > 0:
                return value
        return 1

    def partitions(self):
        with ThreadPoolExecutor(max_workers=max(1, min(self.max_partitions, len(self.urls)))) as pool:
            totals = dict(zip(self.urls, pool.map(self._total_pages, self.urls)))
        all_pages = sum(totals.values())
        size = max(self.pages_per_partition, -(-all_pages // self.max_partitions))
        return [PageRange(url, start, min(total, start + size - 1))
                for url, total in totals.items() for start in range(1, total + 1, size)]

    def read(self, partition: PageRange):
        headers = self._headers()
        for page in range(partition.first, partition.last + 1):
            yield (partition.url,) + fetch_page(self.fetch, partition.url, page, self.page_size, headers, self.policy)


def paged_scan(spark: SparkSession, urls, fetch=None, **options) -> DataFrame:
    """Read every page of the endpoint(s) at ``urls`` in parallel; one row per page.

    ``options``: ``page_size`` (100), ``max_attempts`` (5), ``base_delay``
    (2 s), ``max_delay`` (30 s), ``timeout`` (30 s), ``pages_per_partition``,
    ``max_partitions`` (caps concurrent requests), ``api_key_env`` (name of
    the environment variable holding the key) and ``api_key_header``.
    """
    fetcher = fetch or http_fetch

    class _PagedApi(DataSource):
        @classmethod
        def name(cls):
            return "tollgate_paged_api"

        def schema(self):
            return PAGE_SCHEMA

        def reader(self, schema):
            return PagedApiReader(self.options, fetcher)

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(_PagedApi)
    urls = [urls] if isinstance(urls, str) else list(urls)
    reader = spark.read.format("tollgate_paged_api").option("urls", json.dumps(urls))
    for k, v in options.items():
        reader = reader.option(k, str(v))
    return reader.load()
