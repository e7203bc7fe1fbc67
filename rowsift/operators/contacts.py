"""Repair of the customer fields of orders from the customer master."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowsift import presets as P
from rowsift.functions.parsing import strip


def repair_customers(orders: DataFrame, customers: DataFrame, guest: str = P.GUEST_ACCOUNT) -> DataFrame:
    """The ``orders`` in which something could be repaired, with ``repaired``,
    the names of the changed columns joined by ``|``.

    A missing or unknown customer id becomes the id of the one customer with
    the order's email (stripped, in lower case). Missing contact fields are then
    filled from the customer, except for the ``guest`` account, whose orders
    come from many people.
    """
    contacts = F.struct(*P.CONTACT_COLUMNS)
    email = F.lower(strip("email"))
    master = customers.dropDuplicates(["customer_id"]).select(
        F.col("customer_id").alias("_id"), email.alias("_email"), contacts.alias("_contacts"))
    owners = (master.where("_email != ''").groupBy("_email").agg(F.count("*").alias("_n"), F.min(F.struct("_id", "_contacts")).alias("_owner"))
                    .where("_n = 1").select("_email", "_owner.*"))

    incomplete = reduce(or_, [F.col(c).isNull() for c in P.CONTACT_COLUMNS])
    known = orders.where(incomplete & (F.col("customer_id") != guest))
    known = known.join(master.drop("_email"), F.col("customer_id") == F.col("_id"))
    unknown = orders.join(master.select("_id"), F.col("customer_id") == F.col("_id"), "left_anti")
    recovered = unknown.join(owners, email == F.col("_email")).drop("_email")

    def filled(column: str) -> Column:
        own = F.when(F.col("_id") != guest, F.col("_contacts")[column])
        return F.coalesce(F.col(column), own)
    new = {"customer_id": F.col("_id")} | {c: filled(c) for c in P.CONTACT_COLUMNS}
    changed = F.concat_ws("|", *[F.when(~F.col(c).eqNullSafe(value), c) for c, value in new.items()])
    return (known.unionByName(recovered).withColumn("repaired", changed).where("repaired != ''")
                 .withColumns(new).drop("_id", "_contacts"))
