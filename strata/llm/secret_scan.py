"""Find credentials in texts, and tell copied examples from live ones by who holds them.

Three kinds of secrets have patterns of their own. Beside them, any long key
made of mixed letters and digits is a candidate: its hash is counted over the
whole corpus by distinct repositories and owners. A secret that many owners, or a good
share of an owner's repositories, hold is an example from a manual; one that a
single owner holds in a few repositories looks live. Keys are reported only if
they look live, secrets with a pattern of their own always, with that verdict.
Copies of one text count as a single holder, so that copying a document does not
make its key an example.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.store import saved

#: Kind, pattern, group that holds the secret, and the secret's least length; in the order of the report.
KINDS = (
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
)
#: A whole run of key characters.
KEY = ("key", r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+", 0, 20)
#: A secret held by more owners is a copied example; so is one held in more repositories than both this number and this share of its owner's.
MAX_OWNERS, MAX_REPOSITORIES, MAX_REPOSITORY_SHARE = 1, 10, 0.001


def _parts(text: Column, pattern: str, group: int) -> Column:
    """Per match: characters since the last one, its own length, and of the secret in it the length, the hash and whether it mixes letters and digits.

    The secret itself is not kept, so no table that is saved holds it.
    """
    gaps = F.transform(F.split(text, pattern), F.length)
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    value = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else whole
    zipped = F.arrays_zip(gaps.alias("gap"), F.transform(whole, F.length).alias("length"), value.alias("value"))
    mixed = lambda x: x.rlike("[a-z]") & x.rlike("[A-Z]") & x.rlike("[0-9]")
    safe = F.transform(zipped, lambda x: F.struct(
        x["gap"].alias("gap"), x["length"].alias("length"), F.length(x["value"]).alias("size"), F.sha2(x["value"], 256).alias("secret"), mixed(x["value"]).alias("mixed"),
    ))
    return F.when(text.rlike(pattern), safe)


def find_secrets(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", repository_col: str = "doc_id", owner_col: str = "source",
    max_owners: int = MAX_OWNERS, max_repositories: int = MAX_REPOSITORIES, max_repository_share: float = MAX_REPOSITORY_SHARE,
) -> DataFrame:
    """One row per input row: its id and ``found``, the secrets in order of their place.

    Each has ``start`` and ``end`` (code points, end exclusive), ``kind``,
    ``base`` (found by a pattern of its own), how many ``owners`` and
    ``repositories`` hold the same secret in texts of their own, and whether it
    therefore looks ``live``. Equal texts count once, for the first owner and
    repository among them. Patterns match from left to right without overlaps,
    each kind by itself, over whole texts of any length.

    A NULL text is empty; a NULL owner or repository counts as none. Repeated
    rows are scanned each, other columns are not read, and an empty table gives
    no rows.
    """
    text = F.coalesce(docs[text_col], F.lit(""))
    kinds = (*KINDS, KEY)
    scanned = saved(
        docs.select(
            F.monotonically_increasing_id().alias("row"), docs[id_col].alias("id"), docs[repository_col].alias("repository"), docs[owner_col].alias("owner"), F.xxhash64(text).alias("content"),
            *(_parts(text, pattern, group).alias(kind) for kind, pattern, group, _ in kinds),
        ),
        "secrets",
    )
    each = None
    for order, (kind, _, _, least) in enumerate(kinds):
        before = Window.partitionBy("row").orderBy("pos")
        some = scanned.where(F.col(kind).isNotNull()).select("row", "repository", "owner", "content", F.posexplode(kind).alias("pos", "part"))
        placed = some.select("*", F.sum(F.col("part.gap") + F.coalesce("part.length", F.lit(0))).over(before).alias("end"))
        placed = placed.where((F.col("part.size") >= least) & (F.lit(kind != KEY[0]) | F.col("part.mixed"))).select(
            "row", "repository", "owner", "content", F.lit(order).alias("order"), F.lit(kind).alias("kind"), F.lit(kind != KEY[0]).alias("base"),
            (F.col("end") - F.col("part.length")).alias("start"), "end", F.col("part.secret").alias("secret"),
        )
        each = placed if each is None else each.union(placed)
    each = saved(each, "spans")

    texts = each.groupBy("secret", "content").agg(F.min("owner").alias("owner"), F.min("repository").alias("repository"))
    count = lambda column, name, *more: texts.where(F.col(column).isNotNull()).groupBy("secret", column).count().groupBy("secret").agg(F.count("*").alias(name), *more)
    spread = count("owner", "owners", F.min("owner").alias("holder")).join(count("repository", "repositories"), "secret", "full")
    held = scanned.where("owner IS NOT NULL").groupBy("owner", "repository").count().groupBy(F.col("owner").alias("holder")).agg(F.count("repository").alias("held"))
    spread = spread.join(held, "holder", "left").drop("holder")
    found = each.join(spread, "secret", "left").fillna(0, ["owners", "repositories", "held"])
    few = F.col("repositories") <= F.greatest(F.lit(max_repositories), F.col("held") * max_repository_share)
    found = found.withColumn("live", (F.col("owners") <= max_owners) & few).where(F.col("base") | F.col("live"))
    span = F.struct("start", "order", "end", "kind", "base", "owners", "repositories", "live")
    by_row = found.groupBy("row").agg(F.sort_array(F.collect_list(span)).alias("found"))
    empty = F.array().cast(by_row.schema["found"].dataType)
    return scanned.select("row", "id").join(by_row, "row", "left").select(F.col("id").alias(id_col), F.coalesce("found", empty).alias("found"))


def listed(found: Column) -> Column:
    """``kind:start:end`` of each secret, joined by commas."""
    return F.array_join(F.transform(found, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
