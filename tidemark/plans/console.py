"""Jobs over the console's registry: accounts and registered source databases.

The console's one-row lookups become bulk joins, and its declared table
constraints become audits that list every violating row with its reasons.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.keys import simple_lower
from tidemark.functions.wire import json_is_object
from tidemark.operators.components import connected_components, star_edges
from tidemark.operators.quality import rule_reasons, write_split
from tidemark.operators.relations import (
    attach_parent,
    find_duplicate_keys,
    find_orphans,
    lookup_by_key,
    nest_children,
)
from tidemark.session import new_run_dir
from tidemark.sources.tables import load_table

MASK = "********"


def _users(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_table(spark, base_dir, "console_users")


def _connections(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_table(spark, base_dir, "db_connections")


def normalized_text(c: Column) -> Column:
    """Surrounding white space removed and letters lower-cased."""
    return simple_lower(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""))


def users_with_any_connection(spark: SparkSession, base_dir: str) -> DataFrame:
    return lookup_by_key(_users(spark, base_dir), _connections(spark, base_dir), on="id",
                         key_col="user_id")


def connections_with_owner(spark: SparkSession, base_dir: str) -> DataFrame:
    conns = _connections(spark, base_dir).select("id", "user_id", "conn_name", "adapter", "host")
    return attach_parent(conns, _users(spark, base_dir), fk="user_id",
                         columns={"username": "owner_username", "email": "owner_email"})


def users_with_connections(spark: SparkSession, base_dir: str) -> DataFrame:
    users = _users(spark, base_dir).select("id", "username")
    return nest_children(users, _connections(spark, base_dir), fk="user_id", value="conn_name",
                         count_as="connections", list_as="conn_names")


def orphan_connections(spark: SparkSession, base_dir: str) -> DataFrame:
    return find_orphans(_connections(spark, base_dir), _users(spark, base_dir), fk="user_id") \
        .select("id", "user_id", "conn_name")


def duplicate_console_emails(spark: SparkSession, base_dir: str) -> DataFrame:
    return find_duplicate_keys(_users(spark, base_dir), "email")


def email_identity_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    users = _users(spark, base_dir).withColumn("normalized", normalized_text(F.col("email")))
    users = users.where(F.col("normalized").isNotNull() & (F.col("normalized") != ""))
    return users.groupBy("normalized").agg(
        F.count(F.lit(1)).alias("accounts"), F.count_distinct("email").alias("variants"),
        F.sort_array(F.collect_list("id")).alias("ids")).where(F.col("accounts") >= 2)


def console_user_rules(users: DataFrame) -> tuple[DataFrame, dict[str, Column]]:
    """Rules of the declared accounts table.  Email uniqueness is a grouped
    count joined back, not a window, so a value shared by many rows does not
    become one task."""
    counts = users.where(F.col("email").isNotNull()).groupBy("email").agg(
        F.count(F.lit(1)).alias("_email_rows"))
    u = users.join(counts, "email", "left")
    rules = {
        "username_null": F.col("username").isNull(),
        "username_too_long": F.char_length("username") > 30,
        "email_too_long": F.char_length("email") > 30,
        "email_duplicate": F.col("_email_rows") > 1,
        "password_null": F.col("password").isNull(),
        "password_too_long": F.char_length("password") > 100,
    }
    return u, rules


def console_user_validation(spark: SparkSession, base_dir: str, run: str | None = None) -> DataFrame:
    """Accounts that break the declared table rules, each with its sorted reasons.

    The new folder ``run`` (by default one under the shared folder) receives
    the valid accounts and, with their reasons, the quarantined ones; see
    :func:`tidemark.operators.quality.write_split`.
    """
    users = _users(spark, base_dir)
    u, rules = console_user_rules(users)
    tagged = u.select(*users.columns, rule_reasons(rules).alias("reasons"))
    rejected = write_split(tagged, F.size("reasons") > 0, run or new_run_dir(spark, "console_user_validation"))
    return rejected.select("id", "reasons")


def connections_per_adapter(spark: SparkSession, base_dir: str) -> DataFrame:
    c = _connections(spark, base_dir).withColumn("adapter_norm", normalized_text(F.col("adapter")))
    return c.groupBy("adapter_norm").agg(
        F.count(F.lit(1)).alias("connections"), F.count_distinct("user_id").alias("owners"),
        F.count_distinct("adapter").alias("variants"))


def top_connection_owners(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    per = _connections(spark, base_dir).where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("connections"))
    users = _users(spark, base_dir).select(F.col("id").alias("user_id"), "username")
    owners = per.join(users, "user_id")
    order = [F.col("connections").desc(), F.col("user_id").asc()]
    top = owners.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "user_id", "username", "connections")


def account_duplicate_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accounts linked through a shared email or shared source credentials,
    taken transitively (connected components)."""
    users = _users(spark, base_dir).select("id", normalized_text(F.col("email")).alias("_email"))
    by_email = star_edges(users, "_email", "id")
    conns = _connections(spark, base_dir).join(
        users.select(F.col("id").alias("user_id")).hint("merge"), "user_id", "left_semi")
    cred = F.struct(normalized_text(F.col("host")).alias("h"), F.col("port").alias("p"),
                    F.col("db_name").alias("d"), F.col("db_user").alias("u"),
                    F.col("password").alias("w"))
    owners = conns.select(F.to_json(cred).alias("_cred"), F.col("user_id").alias("id"))
    by_cred = star_edges(owners, "_cred", "id")
    comp = connected_components(by_email.unionByName(by_cred))
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comp.join(sizes.hint("merge"), "component").select(
        F.col("vertex").alias("id"), F.col("component").alias("cluster_id"), "size")


_CONNECTION_LIMITS = {"adapter": 30, "conn_name": 100, "host": 100, "db_user": 200,
                      "password": 200, "db_name": 200, "notes": 200}
_CONNECTION_REQUIRED = ["adapter", "conn_name", "host", "port", "db_user", "password", "db_name"]


def connection_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    conns = _connections(spark, base_dir)
    owners = _users(spark, base_dir).select(F.col("id").alias("_owner"))
    c = conns.join(owners, conns["user_id"] == owners["_owner"], "left")
    rules = {f"{col}_too_long": F.char_length(col) > n for col, n in _CONNECTION_LIMITS.items()}
    rules.update({f"{col}_null": F.col(col).isNull() for col in _CONNECTION_REQUIRED})
    rules["port_out_of_range"] = (F.col("port") < 1) | (F.col("port") > 65535)
    rules["owner_missing"] = F.col("user_id").isNotNull() & F.col("_owner").isNull()
    rules["config_not_object"] = (F.col("debezium_config").isNotNull()
                                  & ~json_is_object("debezium_config"))
    tagged = c.select("id", rule_reasons(rules).alias("reasons"))
    return tagged.where(F.size("reasons") > 0)


_CONFIG_SCHEMA = T.StructType([T.StructField(n, T.StringType()) for n in (
    "topic.prefix", "table.include.list", "database.hostname", "database.port",
    "database.user", "database.dbname")])


def connection_config_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each connection's stored connector settings really point at."""
    conns = _connections(spark, base_dir).where(json_is_object("debezium_config"))
    cfg = F.from_json("debezium_config", _CONFIG_SCHEMA)
    c = conns.select("id", "host", "port", "db_user", "db_name", cfg.alias("_c"))

    def differs(setting: str, column: Column) -> Column:
        return ~F.col(f"_c.`{setting}`").eqNullSafe(column) | F.col(f"_c.`{setting}`").isNull()

    rules = {"host": differs("database.hostname", F.col("host")),
             "port": differs("database.port", F.col("port").cast("string")),
             "db_user": differs("database.user", F.col("db_user")),
             "db_name": differs("database.dbname", F.col("db_name"))}
    return c.select("id", F.col("_c.`topic.prefix`").alias("topic_prefix"),
                    F.col("_c.`table.include.list`").alias("table_filter"),
                    rule_reasons(rules).alias("mismatches"))


class _Number(str):
    """A JSON number, kept as it was written."""


def _masked_json(node) -> str:
    if isinstance(node, _Number):
        return str(node)
    if isinstance(node, dict):
        return "{" + ",".join(_masked_json(k) + ":" + _masked_json(MASK if k.lower().endswith("password") else v)
                              for k, v in node.items()) + "}"
    if isinstance(node, list):
        return "[" + ",".join(map(_masked_json, node)) + "]"
    text = json.dumps(node, ensure_ascii=False)
    # A lone surrogate cannot be written as UTF-8 and stays escaped.
    return json.dumps(node) if any("\ud800" <= c <= "\udfff" for c in text) else text


def _mask_text(text):
    if text is None:
        return None
    try:
        return _masked_json(json.loads(text, parse_int=_Number, parse_float=_Number))
    except RecursionError:
        return json.dumps(MASK)  # too deep to look through
    except ValueError:
        return text


@F.pandas_udf(T.StringType())
def mask_config_secrets(config: pd.Series) -> pd.Series:
    """Connector settings with every ``*password`` member's value masked, at
    any depth.  Text that is not JSON is returned unchanged."""
    return config.map(_mask_text)


def mask_connection_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    conns = _connections(spark, base_dir)
    return conns.select("id", "host", "db_user",
                        F.when(F.col("password").isNotNull(), F.lit(MASK)).alias("password"),
                        mask_config_secrets("debezium_config").alias("config"))


# Reference SQL (DuckDB, over views named after the stored tables) for the
# jobs above whose result plain SQL states directly; the tests compare them.

USERS_WITH_ANY_CONNECTION_SQL = """
SELECT u.* FROM console_users u
WHERE u.id IN (SELECT user_id FROM db_connections WHERE user_id IS NOT NULL)
"""

CONNECTIONS_WITH_OWNER_SQL = """
SELECT c.id, c.user_id, c.conn_name, c.adapter, c.host,
       u.username AS owner_username, u.email AS owner_email
FROM db_connections c LEFT JOIN console_users u ON c.user_id = u.id
"""

USERS_WITH_CONNECTIONS_SQL = """
SELECT u.id, u.username, count(c.id) AS connections,
       coalesce(list_sort(list(c.conn_name) FILTER (WHERE c.conn_name IS NOT NULL)), []) AS conn_names
FROM console_users u LEFT JOIN db_connections c ON c.user_id = u.id
GROUP BY u.id, u.username
"""

ORPHAN_CONNECTIONS_SQL = """
SELECT id, user_id, conn_name FROM db_connections
WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM console_users)
"""

DUPLICATE_CONSOLE_EMAILS_SQL = """
SELECT email, count(*) AS accounts, list_sort(list(id)) AS ids
FROM console_users WHERE email IS NOT NULL GROUP BY email HAVING count(*) >= 2
"""

CONNECTIONS_PER_ADAPTER_SQL = """
SELECT lower(trim(adapter)) AS adapter_norm, count(*) AS connections,
       count(DISTINCT user_id) AS owners, count(DISTINCT adapter) AS variants
FROM db_connections GROUP BY 1
"""

TOP_CONNECTION_OWNERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, c.user_id) AS INTEGER) AS rank,
       c.user_id, u.username, count(*) AS connections
FROM db_connections c JOIN console_users u ON c.user_id = u.id
GROUP BY c.user_id, u.username
ORDER BY rank LIMIT 10
"""

CONSOLE_USER_VALIDATION_SQL = """
WITH dup AS (SELECT email FROM console_users WHERE email IS NOT NULL
             GROUP BY email HAVING count(*) > 1),
r AS (
  SELECT u.id, list_sort(list_filter([
      CASE WHEN u.username IS NULL THEN 'username_null' END,
      CASE WHEN length(u.username) > 30 THEN 'username_too_long' END,
      CASE WHEN length(u.email) > 30 THEN 'email_too_long' END,
      CASE WHEN d.email IS NOT NULL THEN 'email_duplicate' END,
      CASE WHEN u.password IS NULL THEN 'password_null' END,
      CASE WHEN length(u.password) > 100 THEN 'password_too_long' END], lambda x: x IS NOT NULL)) AS reasons
  FROM console_users u LEFT JOIN dup d ON u.email = d.email)
SELECT id, reasons FROM r WHERE len(reasons) > 0
"""
