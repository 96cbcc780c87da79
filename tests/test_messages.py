import pytest
from pyspark.sql import functions as F
from tessera.plans import messages
from tests.compare import check

DERBY = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


@pytest.mark.parametrize("name,sql", [
    ("messages_quarantine", messages.QUARANTINE_SQL),
    ("listens_parse", messages.LISTENS_SQL),
    ("messages_schema_profile", messages.SCHEMA_PROFILE_SQL),
])
def test_matches_sql(spark, sf01, name, sql):
    check(getattr(messages, name)(spark, sf01), sql, sf01, ["messages"])


def _deliver(spark, sf01, src, lo, hi):
    msgs = spark.read.parquet(f"{sf01}/messages.parquet")
    part = msgs.where((F.col("msg_offset") >= lo) & (F.col("msg_offset") < hi))
    part.coalesce(1).write.mode("append").parquet(src)
