"""Building every asset of the feed catalog in dependency order.

The catalog (one row per published asset, with ``kind`` and ``depends_on``)
is small, fixed metadata; it is read on the driver to order the builds.
Each asset is built from the stored versions of its inputs (never
recomputed), exported as CSV and then made current.  An asset whose
build fails is logged and keeps its previous version, and assets depending on it are not
rebuilt in that run.  Finished assets are recorded per run, so rerunning
with the same ``run_id`` after a stop resumes with the failed or unfinished
assets.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.functions.text import sql_whitespace
from feedmart.operators.combine import union_by_name
from feedmart.operators.responses import decode_feed
from feedmart.plans.decode_sql import LATEST_PER_URL_SQL, records_sql
from feedmart.plans.engagement import clean_columns, group_stats, user_stats, users_posts_enrichment
from feedmart.plans.ingest import nested_value_sql
from feedmart.plans.revenue import ratio_change, revenue_daily
from feedmart.sinks.publish import publish
from feedmart.sinks.store import create_marker, path_exists, read_table, table_exists
from feedmart.sources.tables import load
from feedmart.workspace import new_run_root

log = logging.getLogger(__name__)


@dataclass
class Asset:
    name: str
    kind: str
    depends_on: list[str]
    inputs: list[str]
    build: Callable[[Callable[[str], DataFrame]], DataFrame]


def _aligned(df: DataFrame, like: DataFrame) -> DataFrame:
    """``df`` with exactly the columns of ``like`` (missing ones null, in its order)."""
    cols = []
    for f in like.schema.fields:
        c = F.col(f"`{f.name}`") if f.name in df.columns else F.lit(None)
        cols.append(c.cast(f.dataType).alias(f.name))
    return df.select(*cols)


def catalog_assets(catalog: DataFrame, pages: DataFrame, ledger: DataFrame,
                   feed_tables: dict[str, DataFrame]) -> list[Asset]:
    """Builders of every catalog asset.

    Fetched assets ``raw_F`` decode feed F from the landed responses, with
    the columns of the stored table F.  Named transforms use their operator;
    any other transform stacks its inputs by column name (a single input is
    published unchanged).
    """
    named: dict[str, tuple[list[str], Callable]] = {
        "cleaned_users": (["raw_users"], lambda g: clean_columns(g("raw_users"))),
        "enriched_posts": (["raw_users", "raw_posts"], lambda g: users_posts_enrichment(g("raw_users"), g("raw_posts"))),
        "user_stats": (["raw_users", "raw_posts", "raw_comments", "raw_albums", "raw_photos"],
                       lambda g: user_stats(g("raw_users"), g("raw_posts"), g("raw_comments"), g("raw_albums"),
                                            g("raw_photos"))),
        "company_stats": (["raw_users", "raw_posts"], lambda g: group_stats(g("raw_users"), g("raw_posts"))),
        "revenue": ([], lambda g: revenue_daily(ledger).select("dt", "amount")),
        "revenue__ratio_change": (["revenue"], lambda g: ratio_change(g("revenue"), "amount", "dt")),
    }
    assets = []
    for row in catalog.select("asset", "kind", "depends_on").collect():
        deps = list(row.depends_on or [])
        if row.kind == "api_fetch":
            feed = row.asset[len("raw_"):]
            build = (lambda f: lambda g: _aligned(decode_feed(pages, f), feed_tables[f]))(feed)
            inputs: list[str] = []
        elif row.asset in named:
            inputs, build = named[row.asset]
        else:
            inputs = deps
            build = (lambda ds: lambda g: union_by_name(*[g(d) for d in ds]))(deps)
        assets.append(Asset(row.asset, row.kind, deps, inputs, build))
    return assets


def build_order(assets: list[Asset]) -> list[Asset]:
    """Assets sorted so every asset follows the assets it depends on or reads."""
    by_name = {a.name: a for a in assets}
    order: list[Asset] = []
    state: dict[str, int] = {}

    def visit(a: Asset) -> None:
        if state.get(a.name) == 2:
            return
        if state.get(a.name) == 1:
            raise ValueError(f"dependency cycle through {a.name}")
        state[a.name] = 1
        for d in sorted(set(a.depends_on) | set(a.inputs)):
            if d in by_name:
                visit(by_name[d])
        state[a.name] = 2
        order.append(a)

    for a in assets:
        visit(a)
    return order


def build_levels(ordered: list[Asset]) -> list[list[Asset]]:
    """Group assets (in build order) into levels whose members do not depend on each other."""
    level: dict[str, int] = {}
    for a in ordered:
        ups = [level[d] for d in set(a.depends_on) | set(a.inputs) if d in level]
        level[a.name] = 1 + max(ups) if ups else 0
    out: list[list[Asset]] = [[] for _ in range(max(level.values(), default=-1) + 1)]
    for a in ordered:
        out[level[a.name]].append(a)
    return out


def materialize_all_assets(spark: SparkSession, root: str, catalog: DataFrame, pages: DataFrame,
                           ledger: DataFrame, feed_tables: dict[str, DataFrame],
                           run_id: str | None = None, max_parallel: int = 8) -> DataFrame:
    """Build and publish every catalog asset; one row per asset with its row count."""
    run_id = run_id or uuid.uuid4().hex
    done_dir = f"{root}/_runs/{run_id}"
    assets = build_order(catalog_assets(catalog, pages, ledger, feed_tables))
    names = {a.name for a in assets}
    failed: set[str] = set()
    counts: dict[str, int | None] = {}

    def get(name: str) -> DataFrame:
        return read_table(spark, root, name)

    def build(asset: Asset) -> None:
        marker = f"{done_dir}/{asset.name}"
        upstream = [d for d in set(asset.depends_on) | set(asset.inputs) if d in names]
        if any(d in failed for d in upstream):
            failed.add(asset.name)
        elif not path_exists(spark, marker):
            try:
                stored = publish(asset.build(get), root, asset.name)
                create_marker(spark, marker)
                counts[asset.name] = stored.num_records
            except Exception:  # the asset keeps its previous version; dependents wait
                log.exception("asset %s was not rebuilt", asset.name)
                failed.add(asset.name)
        if asset.name not in counts:
            counts[asset.name] = get(asset.name).count() if table_exists(spark, root, asset.name) else None

    # Assets of one level depend only on earlier levels: build each level's
    # assets as concurrent Spark jobs.
    for level in build_levels(assets):
        with ThreadPoolExecutor(max_workers=max_parallel) as pool:
            list(pool.map(build, level))
    rows = [(a.name, counts[a.name]) for a in assets]
    return spark.createDataFrame(rows, "asset string, num_records bigint")


FEEDS = ("todos", "comments", "albums", "photos", "users", "posts")


def materialize_all_assets_job(spark: SparkSession, folder: str, root: str | None = None,
                               run_id: str | None = None) -> DataFrame:
    """Build the whole catalog in ``root``; a run that stopped goes on when started again with its ``run_id``."""
    root = root or new_run_root(spark, "materialize_all_assets")
    feed_tables = {f: load(spark, folder, f) for f in FEEDS}
    return materialize_all_assets(
        spark, root, load(spark, folder, "feed_catalog"), load(spark, folder, "api_pages"),
        load(spark, folder, "revenue_entries"), feed_tables, run_id,
    )


def _materialize_all_assets_sql() -> str:
    raw = "SELECT * FROM typed WHERE page_id IN (SELECT page_id FROM latest) AND feed = '{f}'"
    company = f"lower(nullif(trim({nested_value_sql('kv_company', 'name')} ->> '$', {sql_whitespace()}), ''))"
    return "WITH " + records_sql() + "," + LATEST_PER_URL_SQL + f""",
users_company AS (SELECT k.page_id, k.pos, first(k.v ORDER BY k.key) FILTER (WHERE k.col = 'company') AS kv_company
                  FROM kv k WHERE k.feed = 'users' AND k.page_id IN (SELECT page_id FROM latest)
                  GROUP BY k.page_id, k.pos),
n AS (SELECT feed, count(*) AS c FROM typed WHERE page_id IN (SELECT page_id FROM latest) GROUP BY feed),
c AS (SELECT f, coalesce((SELECT c FROM n WHERE n.feed = f), 0) AS c
      FROM (VALUES ('todos'), ('comments'), ('albums'), ('photos'), ('users'), ('posts')) v(f)),
enriched AS (SELECT count(*) AS c FROM ({raw.format(f='posts')}) p JOIN ({raw.format(f='users')}) u ON u.id = p.user_id),
companies AS (SELECT count(DISTINCT k) + max(CASE WHEN k IS NULL THEN 1 ELSE 0 END) AS c
              FROM (SELECT {company} AS k FROM users_company)),
days AS (SELECT count(DISTINCT CAST(booked_at AT TIME ZONE 'UTC' AS DATE)) AS c FROM revenue_entries)
SELECT asset, num_records::BIGINT AS num_records FROM (
  SELECT 'raw_' || f AS asset, c AS num_records FROM c
  UNION ALL SELECT a, (SELECT sum(c) FROM c WHERE f IN ('todos', 'comments'))
            FROM (VALUES ('merged_data'), ('final_analytics'), ('user_activity_mart')) v(a)
  UNION ALL SELECT a, (SELECT sum(c) FROM c WHERE f IN ('albums', 'photos'))
            FROM (VALUES ('enriched_albums'), ('album_stats'), ('album_engagement_mart')) v(a)
  UNION ALL SELECT a, (SELECT c FROM c WHERE f = 'users') FROM (VALUES ('cleaned_users'), ('user_stats')) v(a)
  UNION ALL SELECT 'enriched_posts', (SELECT c FROM enriched)
  UNION ALL SELECT 'company_stats', (SELECT c FROM companies)
  UNION ALL SELECT a, (SELECT c FROM days) FROM (VALUES ('revenue'), ('revenue__ratio_change')) v(a))
"""


MATERIALIZE_ALL_ASSETS_SQL = _materialize_all_assets_sql()
