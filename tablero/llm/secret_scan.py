"""Search for credentials in texts, weighed by who else in the corpus has them.

Keys that fit a known form always count. Long mixed tokens count only if few owners have them:
a value that many owners share is a copied example, not somebody's live credential.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablero.llm.staging import staged

#: Kinds in the order in which spans of one start are listed.
KINDS = ("assign", "access", "hex", "mixed")
_ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_ACCESS, _HEX = r"AKIA[A-Z0-9]{16,}", r"[0-9a-f]{24,}"
_MIXED = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{24,}"


_MATCHES = "array<struct<kind:int,skip:int,size:int,secret:string>>"


def _quoted(pattern: str) -> str:
    return "r'" + pattern.replace("'", r"\x27") + "'"


def _matches(kind: int, pattern: str, value: str = "m", keep: str = "true") -> Column:
    """All matches of ``pattern`` in ``text``, each with the number of characters before it.

    The text between matches and the matches alternate. ``value`` (the credential in a match
    ``m``) and ``keep`` (a test of ``m``) are SQL; a match that fails the test has no secret.
    """
    quoted = _quoted(pattern)
    found = F.expr(f"""zip_with(split(text, {quoted}), regexp_extract_all(text, {quoted}, 0), (gap, m) -> named_struct(
        'kind', {kind}, 'skip', length(gap), 'size', length(m), 'secret', if({keep}, sha2({value}, 256), null)))""")
    return F.when(F.expr(f"regexp_like(text, {quoted})"), found).otherwise(F.expr(f"cast(array() as {_MATCHES})"))


def credential_matches(docs: DataFrame, repository: str = "doc_id", owner: str = "source") -> DataFrame:
    """Everything in the documents that looks like a credential.

    Returns one row per input row: ``row`` (a number of its own), ``doc_id, repository, owner``
    and ``matches``: per kind and in the order of the text ``kind`` (index in ``KINDS``),
    ``skip`` (characters since the match before), ``size`` and the ``secret``'s SHA-256. The
    text itself isn't kept. A null text is empty.
    """
    texts = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
                        F.col(repository).cast("string").alias("repository"), F.col(owner).cast("string").alias("owner"))
    assigned = f"regexp_extract(m, {_quoted(_ASSIGN)}, 1)"
    return texts.select(F.monotonically_increasing_id().alias("row"), "doc_id", "repository", "owner", F.concat(
        _matches(0, _ASSIGN, assigned, f"length({assigned}) >= 6"), _matches(1, _ACCESS), _matches(2, _HEX),
        _matches(3, _MIXED, "m", "m rlike '[0-9]' and m rlike '[A-Z]' and m rlike '[a-z]'")).alias("matches"))


def secret_ownership(matches: DataFrame, copied_owners: int = 3) -> DataFrame:
    """How many repositories and owners hold each candidate secret.

    Returns ``secret, n_owners, n_repositories, copied``; a secret of at least
    ``copied_owners`` owners is a copied example. Unknown (null) owners count as one.
    """
    seen = matches.select(F.explode("matches.secret").alias("secret"), "owner", "repository").where("secret is not null").distinct()
    by_owner = seen.groupBy("secret", "owner").agg(F.count("*").alias("n"))
    return by_owner.groupBy("secret").agg(
        F.count("*").alias("n_owners"), F.sum("n").alias("n_repositories")
    ).withColumn("copied", F.col("n_owners") >= copied_owners)


def document_secrets(docs: DataFrame, repository: str = "doc_id", owner: str = "source",
                     copied_owners: int = 3) -> DataFrame:
    """The secrets of every document.

    Returns one row per input row: ``doc_id``, ``base`` (spans of known forms) and ``spans``
    (these and the mixed tokens that are not copied examples), each an array of ``start, kind,
    end`` in order, and ``n_live``, the number of spans whose secret is not a copied example.
    Places are running sums over a text's matches, so a text full of them takes linear time.
    """
    found = staged(credential_matches(docs, repository, owner))
    # Read back as a table, so that Spark can split the join where one owner repeats a secret often.
    owned = staged(secret_ownership(found, copied_owners).where(~F.col("copied")).select(F.col("secret").alias("own")))
    each = found.select(F.col("row").alias("of_row"), F.posexplode("matches").alias("n", "m")).select("of_row", "n", "m.*")
    so_far = Window.partitionBy("of_row", "kind").orderBy("n").rowsBetween(Window.unboundedPreceding, 0)
    placed = each.withColumn("end", F.sum(F.col("skip") + F.coalesce("size", F.lit(0))).over(so_far).cast("int")).where("secret is not null")
    span, live = F.struct((F.col("end") - F.col("size")).alias("start"), "kind", "end"), F.col("own").isNotNull()
    spans = placed.join(owned, placed["secret"] == owned["own"], "left").groupBy("of_row").agg(
        F.sort_array(F.collect_list(F.when(F.col("kind") < 3, span))).alias("base"),
        F.sort_array(F.collect_list(F.when((F.col("kind") < 3) | live, span))).alias("spans"),
        F.count(F.when(live, 1)).cast("int").alias("n_live"))
    none = F.expr("cast(array() as array<struct<start:int,kind:int,end:int>>)")
    return found.join(spans, found["row"] == spans["of_row"], "left").select(
        "doc_id", F.coalesce("base", none).alias("base"), F.coalesce("spans", none).alias("spans"), F.coalesce("n_live", F.lit(0)).alias("n_live"))


def spans_text(spans: Column) -> Column:
    """Spans as text, ``kind:start:end`` joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")
