"""Customer-side jobs: entity resolution on the customer master."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsift import presets as P
from rowsift.functions.parsing import digits_only, strip
from rowsift.operators.contacts import repair_customers
from rowsift.operators.entities import connected_components
from rowsift.plans import sql_text as S
from rowsift.sources.tables import read_customer_master, read_raw_orders


def contact_links(customers: DataFrame) -> DataFrame:
    """(id, value) links: the normalised email (stripped, lower-cased) and
    the phone digits when there are at least ten; empty values link nothing."""
    email = F.lower(strip("email"))
    phone = digits_only("phone")
    e = customers.select(F.col("customer_id").alias("id"), F.concat(F.lit("e:"), email).alias("value")) \
        .where(email.isNotNull() & (email != ""))
    p = customers.select(F.col("customer_id").alias("id"), F.concat(F.lit("p:"), phone).alias("value")) \
        .where(F.length(phone) >= 10)
    return e.unionByName(p)


def customer_entity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    cm = read_customer_master(spark, folder).distinct()
    ids = cm.select(F.col("customer_id").alias("id")).where(F.col("id").isNotNull()).distinct()
    comps = connected_components(ids, contact_links(cm.where(F.col("customer_id").isNotNull())))
    return comps.select(F.col("id").alias("customer_id"), "cluster_id", "cluster_size")


CUSTOMER_ENTITY_CLUSTERS_SQL = r"""
WITH RECURSIVE cm AS (SELECT DISTINCT * FROM customer_master WHERE customer_id IS NOT NULL),
links AS (
  SELECT DISTINCT customer_id AS id, value FROM (
    SELECT customer_id, 'e:' || lower(regexp_replace(email, '^[\t\n\x0b\f\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS value
    FROM cm WHERE email IS NOT NULL
    UNION ALL
    SELECT customer_id, 'p:' || regexp_replace(phone, '[^0-9]', '', 'g') FROM cm
    WHERE length(regexp_replace(phone, '[^0-9]', '', 'g')) >= 10)
  WHERE value <> 'e:'),
pairs AS (SELECT DISTINCT a.id AS a, b.id AS b FROM links a JOIN links b USING (value)),
reach(id, other) AS (
  SELECT id, id FROM (SELECT DISTINCT customer_id AS id FROM cm)
  UNION
  SELECT r.id, p.b FROM reach r JOIN pairs p ON p.a = r.other),
comp AS (SELECT id, min(other) AS cluster_id FROM reach GROUP BY id)
SELECT id AS customer_id, cluster_id, CAST(count(*) OVER (PARTITION BY cluster_id) AS BIGINT) AS cluster_size FROM comp"""


def order_customer_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Orders whose customer id or contact data the customer master can repair."""
    repaired = repair_customers(read_raw_orders(spark, folder, position=False), read_customer_master(spark, folder))
    return repaired.select("source_file", "line_no", "customer_id", *P.CONTACT_COLUMNS, "repaired")


_CHANGES = ", ".join(f"CASE WHEN {c} IS DISTINCT FROM new_{c} THEN '{c}' END" for c in ("customer_id", *P.CONTACT_COLUMNS))

ORDER_CUSTOMER_REPAIR_SQL = f"""
WITH m AS (SELECT DISTINCT customer_id, email, phone, province, lower({S.strip('email')}) AS ne FROM customer_master),
owner AS (SELECT ne, min(customer_id) AS id FROM m WHERE ne <> '' GROUP BY ne HAVING count(*) = 1),
o AS (SELECT r.*, CASE WHEN r.customer_id IN (SELECT customer_id FROM m) THEN r.customer_id
                       ELSE coalesce(w.id, r.customer_id) END AS new_customer_id
      FROM raw_orders r LEFT JOIN owner w ON w.ne = lower({S.strip('r.email')})),
f AS (SELECT o.*, {", ".join(f"coalesce(o.{c}, m.{c}) AS new_{c}" for c in P.CONTACT_COLUMNS)}
      FROM o LEFT JOIN m ON m.customer_id = o.new_customer_id AND m.customer_id <> '{P.GUEST_ACCOUNT}')
SELECT source_file, line_no, new_customer_id AS customer_id, {", ".join(f"new_{c} AS {c}" for c in P.CONTACT_COLUMNS)},
       concat_ws('|', {_CHANGES}) AS repaired
FROM f WHERE concat_ws('|', {_CHANGES}) <> ''"""


def normalized_email(col: str = "email"):
    return F.lower(strip(col))


def _people(customers: DataFrame) -> DataFrame:
    """Customers but for the guest account, whose orders come from many people."""
    return customers.where(F.col("customer_id") != P.GUEST_ACCOUNT)


def customer_email_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Order rows whose customer is in the customer master with an email, but
    whose email matches none of that customer's master emails once both are
    stripped and lower-cased. NULL emails are not compared, nor are orders of
    the guest account; the master email shown is the smallest one."""
    from rowsift.sources.tables import read_raw_orders
    cm = _people(read_customer_master(spark, folder)).where(F.col("email").isNotNull())
    master = cm.select("customer_id", normalized_email().alias("_ne")).distinct()
    shown = cm.groupBy("customer_id").agg(F.min("email").alias("master_email"))
    orders = (read_raw_orders(spark, folder, position=False).where(F.col("email").isNotNull())
              .withColumn("_ne", normalized_email()))
    known = orders.join(shown, "customer_id")
    return (known.join(master, ["customer_id", "_ne"], "left_anti")
                 .select("source_file", "line_no", "order_id", "customer_id", F.col("email").alias("order_email"),
                         "master_email", F.lit("EMAIL_MISMATCH").alias("issue_type")))


CUSTOMER_EMAIL_MISMATCHES_SQL = f"""
WITH m AS (SELECT DISTINCT customer_id, email, lower({S.strip('email')}) AS ne FROM customer_master
      WHERE email IS NOT NULL AND customer_id <> '{P.GUEST_ACCOUNT}'),
o AS (SELECT *, lower({S.strip('email')}) AS ne FROM raw_orders
      WHERE email IS NOT NULL AND customer_id IN (SELECT customer_id FROM m))
SELECT source_file, line_no, order_id, customer_id, email AS order_email,
       (SELECT min(m.email) FROM m WHERE m.customer_id = o.customer_id) AS master_email,
       'EMAIL_MISMATCH' AS issue_type
FROM o WHERE NOT EXISTS (SELECT 1 FROM m WHERE m.customer_id = o.customer_id AND m.ne = o.ne)"""


def _standard_province(df: DataFrame, codes: DataFrame) -> DataFrame:
    """Add ``_np``: the stripped province, as its canonical name when it is a
    known spelling."""
    from rowsift.operators.lookup import map_column
    from rowsift.operators.validation import alias_table
    mapped = map_column(df, strip("province"), alias_table(codes, "in_row_rules"), "_canon")
    return mapped.withColumn("_np", F.coalesce("_canon", strip("province"))).drop("_canon")


def customer_province_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Order rows whose customer is in the customer master with a province,
    but whose standardised province matches none of that customer's
    standardised master provinces. NULL provinces are not compared, nor are
    orders of the guest account; the master province shown is the smallest raw one."""
    from rowsift.sources.tables import read_province_codes, read_raw_orders
    codes = read_province_codes(spark, folder)
    cm = _standard_province(_people(read_customer_master(spark, folder)).where(F.col("province").isNotNull()), codes)
    master = cm.select("customer_id", "_np").distinct()
    shown = cm.groupBy("customer_id").agg(F.min("province").alias("master_province"))
    orders = _standard_province(read_raw_orders(spark, folder, position=False).where(F.col("province").isNotNull()), codes)
    known = orders.join(shown, "customer_id")
    return (known.join(master, ["customer_id", "_np"], "left_anti")
                 .select("source_file", "line_no", "order_id", "customer_id", F.col("province").alias("order_province"),
                         "master_province", F.lit("PROVINCE_MISMATCH").alias("issue_type")))


CUSTOMER_PROVINCE_MISMATCHES_SQL = f"""
WITH rmap AS (SELECT DISTINCT alias, canonical FROM province_codes WHERE in_row_rules OR alias = canonical),
m AS (SELECT DISTINCT c.customer_id, c.province, coalesce(r.canonical, {S.strip('c.province')}) AS np
      FROM customer_master c LEFT JOIN rmap r ON r.alias = {S.strip('c.province')}
      WHERE c.province IS NOT NULL AND c.customer_id <> '{P.GUEST_ACCOUNT}'),
o AS (SELECT x.*, coalesce(r.canonical, {S.strip('x.province')}) AS np
      FROM raw_orders x LEFT JOIN rmap r ON r.alias = {S.strip('x.province')}
      WHERE x.province IS NOT NULL AND x.customer_id IN (SELECT customer_id FROM m))
SELECT source_file, line_no, order_id, customer_id, province AS order_province,
       (SELECT min(m.province) FROM m WHERE m.customer_id = o.customer_id) AS master_province,
       'PROVINCE_MISMATCH' AS issue_type
FROM o WHERE NOT EXISTS (SELECT 1 FROM m WHERE m.customer_id = o.customer_id AND m.np = o.np)"""
