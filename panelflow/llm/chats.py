"""Keep the longest log of each conversation and render it as training text.

Services often log a chat anew after every turn, so most logs are the beginning of a longer one.  A
running hash over a conversation's turns names each of its beginnings.  A whole conversation whose
hash is a beginning of a longer one is dropped by an anti-join; of equal ones the smallest id stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TURN = "<|{}|>\n{}\n"


def render_maximal_chats(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text", template: str = TURN) -> DataFrame:
    """Conversations that no other one continues, one row each: ``id_col``, ``n_turns``, ``text``.

    Turns stand in the order of ``turn_col``, null first, then of role and text, so repeated rows are
    repeated turns.  Null roles and texts render as empty but are no empty texts when compared.  Rows
    without an id are left out.  ``template`` takes the role and the text.
    """
    rows = turns.select(*(F.col(c).alias(k) for c, k in ((id_col, "id"), (turn_col, "turn"), (role_col, "role"), (text_col, "text")))).where("id is not null")
    order = Window.partitionBy("id").orderBy("turn", "role", "text")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("place", F.row_number().over(order))
    known = ("place", F.col("role").isNull(), F.col("text").isNull(), "role", "text")
    hashes = [F.bit_xor(F.xxhash64(F.lit(seed), *known)).over(so_far).alias(f"hash{seed}") for seed in (1, 2)]
    begun = rows.select("id", "place", *hashes, F.lead("place").over(order).isNull().alias("whole"))
    beginning = ["place", "hash1", "hash2"]
    whole = begun.where("whole").groupBy(*beginning).agg(F.min("id").alias("id"))
    kept = whole.join(begun.where("not whole").select(*beginning).distinct(), beginning, "left_anti")
    first, middle, last = template.split("{}")
    piece = F.concat(F.lit(first), F.coalesce("role", F.lit("")), F.lit(middle), F.coalesce("text", F.lit("")), F.lit(last))
    told = rows.join(kept.select("id"), "id", "left_semi").groupBy("id").agg(
        F.count("*").alias("n_turns"), F.array_sort(F.collect_list(F.struct("place", piece.alias("piece")))).alias("pieces"))
    return told.select(F.col("id").alias(id_col), "n_turns", F.array_join("pieces.piece", "").alias("text"))
