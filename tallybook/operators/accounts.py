"""Customer accounts that belong to one customer: merging them, and finding misspelt ones."""

from __future__ import annotations

import sys
import unicodedata
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybook.operators.matching import customer_name_collisions
from tallybook.schema import Tables


def account_map(buyers: DataFrame) -> DataFrame:
    """Old and surviving number of every account that shares its name with an older one."""
    groups = customer_name_collisions(buyers)
    return groups.filter("cus_id <> group_id").select("cus_id", F.col("group_id").alias("surviving_id"))


def merge_accounts(t: Tables, moved: DataFrame) -> Tables:
    """Move balances and invoices of the accounts in ``moved`` to their surviving accounts.

    Survivors keep their own name and telephone; the other accounts disappear.
    """
    balances = t.buyer.join(moved, "cus_id").groupBy("surviving_id").agg(F.sum("balance").alias("more"))
    kept = t.buyer.join(moved, "cus_id", "left_anti")
    balance = (F.col("balance") + F.coalesce("more", F.lit(0))).cast("decimal(20,2)")
    buyer = kept.join(balances, F.col("cus_id") == F.col("surviving_id"), "left").withColumn("balance", balance)
    invoice = t.invoice.join(moved, "cus_id", "left").withColumn("cus_id", F.coalesce("surviving_id", "cus_id"))
    return t.with_table("buyer", buyer.select(t.buyer.columns)).with_table("invoice", invoice.select(t.invoice.columns))


def merged_counts(merged: Tables, moved: DataFrame) -> DataFrame:
    """For every surviving account: accounts it stands for, balance, and invoices."""
    others = moved.groupBy(F.col("surviving_id").alias("cus_id")).agg(F.count(F.lit(1)).alias("others"))
    invoices = merged.invoice.groupBy("cus_id").agg(F.count(F.lit(1)).alias("invoices"))
    return merged.buyer.join(others, "cus_id", "left").join(invoices, "cus_id", "left").select(
        "cus_id",
        (F.coalesce("others", F.lit(0)) + 1).cast("bigint").alias("merged_accounts"),
        F.col("balance").cast("decimal(20,2)").alias("balance"),
        F.coalesce("invoices", F.lit(0)).cast("bigint").alias("invoices"),
    )


@lru_cache(maxsize=1)
def _accents() -> tuple[str, str]:
    """Accented letters and combining marks, and the bare letters that replace the former."""
    letters, marks, bare = [], [], []
    for character in map(chr, range(0x80, sys.maxunicode + 1)):
        parts = [c for c in unicodedata.normalize("NFD", character) if not unicodedata.combining(c)]
        if not parts:
            marks.append(character)
        elif len(parts) == 1 and parts[0] != character:
            letters.append(character)
            bare.append(parts[0])
    return "".join(letters + marks), "".join(bare)


def plain_name(first: str, last: str) -> Column:
    """Full name in lower case, without outer spaces of its parts and without accents."""
    name = F.concat(F.trim(F.col(first)), F.lit(" "), F.trim(F.col(last)))
    return F.translate(F.lower(name), *_accents())


def _with_letters_missing(name: Column) -> Column:
    """The text and every text that leaves out one or two of its characters, as hashes."""

    def without_one(text: Column) -> Column:
        places = F.sequence(F.lit(1), F.greatest(F.length(text), F.lit(1)))
        return F.transform(places, lambda at: F.concat(F.substring(text, F.lit(1), at - 1), F.substring(text, at + 1, F.length(text))))

    once = F.array_distinct(without_one(name))
    twice = F.flatten(F.transform(once, without_one))
    return F.array_distinct(F.transform(F.concat(F.array(name), once, twice), lambda text: F.xxhash64(text)))


def misspelt_accounts(buyers: DataFrame) -> DataFrame:
    """Pairs of customer names that are one or two letters apart, with the accounts that bear them.

    Two such names become equal if at most two letters are left out of each.  Each distinct name is
    therefore listed under all texts it gives that way, and only names that meet are compared: common
    surnames alone bring nobody together.  The lists hold over a hundred rows for each name, which Spark doesn't
    foresee from the size of the accounts, so the joins say that neither side is to be broadcast.
    """
    named = buyers.select("cus_id", plain_name("first_name", "last_name").alias("name")).filter("name is not null")
    groups = named.groupBy("name").agg(F.min("cus_id").alias("group"), F.count(F.lit(1)).alias("accounts"))
    listed = groups.select("group", F.explode(_with_letters_missing(F.col("name"))).alias("part"))
    a, b = listed.withColumnRenamed("group", "group_a"), listed.withColumnRenamed("group", "group_b")
    met = a.join(b.hint("merge"), "part").filter("group_a < group_b").select("group_a", "group_b").distinct()
    for side in "ab":
        met = met.join(groups.select(*[F.col(c).alias(f"{c}_{side}") for c in groups.columns]).hint("merge"), f"group_{side}")
    return met.withColumn("distance", F.levenshtein("name_a", "name_b")).filter("distance <= 2").select(
        "group_a", "group_b", "distance", "accounts_a", "accounts_b"
    )
