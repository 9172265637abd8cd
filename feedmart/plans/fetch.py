"""Fetch jobs: scan a table of addresses, and land pages of every feed.

Both fetch on the executors and land what they fetched as a stored table
before anything else reads it, so each address is read once per run and all
later steps see the same text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from feedmart.sinks.store import read_table, store_table
from feedmart.sources.http import fetch_bodies, fetch_responses


def http_json_scan(addresses: DataFrame, root: str, address_col: str = "address",
                   partitions: int | None = None) -> DataFrame:
    """One row per input row: its key columns and the body fetched from its address.

    Distinct addresses are fetched once and landed as table ``fetched_bodies``;
    repeated addresses share the landed body.  Any unreadable address fails
    the job before anything is landed.
    """
    spark = addresses.sparkSession
    store_table(fetch_bodies(addresses, address_col, partitions=partitions), root, "fetched_bodies")
    landed = read_table(spark, root, "fetched_bodies")
    keys = [c for c in addresses.columns if c != address_col]
    return addresses.join(landed, address_col).select(*keys, "body")


def land_pages(requests: DataFrame, root: str, partitions: int | None = None) -> DataFrame:
    """Fetch every page request (``feed, url, page_no, address``) and land the responses.

    Every response is kept, failures included, with its status, content
    type, attempt count and fetch time, in the layout of ``api_pages``.
    """
    store_table(fetch_responses(requests, partitions=partitions), root, "landed_pages")
    return read_table(requests.sparkSession, root, "landed_pages")
