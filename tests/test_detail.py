"""Detail tables and load reports agree with the reference SQL over real inputs."""

import pytest

from agora.plans import detail, detail_sql
from tests.oracle import assert_same, duck

TABLES = [
    "users",
    "communities",
    "posts",
    "comments",
    "media",
    "group_members",
    "pinned_posts",
    "friends",
    "likes",
    "reactions",
]


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("table", TABLES)
def test_dds_table_matches_sql(spark, sf001, con, table):
    df = getattr(detail, f"dds_{table}")(spark, sf001)
    assert_same(df, con, getattr(detail_sql, f"DDS_{table.upper()}_SQL"), table)


@pytest.mark.parametrize(
    "name",
    ["load_report", "parse_entity", "fk_orphans", "route_events", "raw_quarantine", "dds_rejects"],
)
def test_reports_match_sql(spark, sf001, con, name):
    df = getattr(detail, name)(spark, sf001)
    assert_same(df, con, getattr(detail_sql, f"{name.upper()}_SQL"), name)
