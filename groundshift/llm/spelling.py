"""Group rare spelling variants under frequent words at edit distance 1.

Letters are hashed to a reduced alphabet of a few symbols, so the full one-edit neighbourhood of a
reduced word can be enumerated regardless of the real alphabet's size (Boytsov, "Indexing methods
for approximate dictionary searching", 2011). The neighbourhoods are joined to the reduced
vocabulary, and the candidate pairs are verified against the original words.

Many words share a reduced form. However, a single edit leaves one half of the word unchanged, so
that half is included in the join key to keep the number of rows per key small.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groundshift.functions.sql import aggregate, append, array, let
from groundshift.llm.batches import sanitize_text
from groundshift.operators.components import relabel
from groundshift.operators.skew import join_salted
from groundshift.session import get_shuffle_partitions
from groundshift.workspace import Scratch, checkpoint_to_parquet

MIN_LETTERS = 7
SYMBOLS = 4

# Maximum number of trailing symbols in a join key, which bounds the neighbourhood of a long word.
# Earlier edits leave this suffix unchanged and are matched like edits that keep a letter's symbol.
_KEY_SYMBOLS = 48

_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def extract_words(docs: DataFrame, min_letters: int = MIN_LETTERS) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each run of at least ``min_letters`` letters.

    Letters are A-Z, a-z and À-ÿ; only A-Z are lowercased. Null text produces no rows, and
    duplicate input rows are not deduplicated.
    """
    matches = F.regexp_extract_all(
        sanitize_text(), F.lit(f"[A-Za-zÀ-ÿ]{{{min_letters},}}"), 0
    )
    ascii_lower = f"translate(run, '{_CAPITALS}', '{_CAPITALS.lower()}')"
    return docs.select("doc_id", F.explode(matches).alias("run")).selectExpr(
        "doc_id",
        f"if(length(run) = octet_length(run), lower(run), {ascii_lower}) AS word",
    )


def _add_reduced_form(vocabulary: DataFrame, symbols: int) -> DataFrame:
    """Add each word's ``size`` and ``reduced`` form, with an extra symbol to allow a deletion."""
    letters = f"split(right(word, {_KEY_SYMBOLS + 1}), '')"
    reduced = f"array_join(transform({letters}, c -> char(48 + pmod(hash(c), {symbols}))), '')"
    return append(vocabulary, {"size": "length(word)", "reduced": reduced})


def _key(size: str, reduced: str, use_prefix: str) -> str:
    """Build the SQL join key from a length, a reduced form and one half of ``word``."""
    half = f"if({use_prefix}, left(word, {size} DIV 2), right(word, {size} - {size} DIV 2))"
    return f"xxhash64({size}, right({reduced}, {_KEY_SYMBOLS}), {use_prefix}, {half})"


def _exact_match_keys(words: DataFrame, size: str = "size") -> DataFrame:
    half_keys = array(
        _key(size, "reduced", use_prefix) for use_prefix in ("true", "false")
    )
    return words.selectExpr(f"explode({half_keys}) AS key", "word", "n")


def _edit_neighbour_keys(words: DataFrame) -> DataFrame:
    """Generate a join ``key`` for each reduced form within one edit of a word's reduced form.

    Edits are generated in one direction only: an insertion as its inverse deletion, and a
    substitution from the word with the higher symbol. A ``symbol`` of -1 denotes a deletion.
    """
    positions = words.selectExpr("*", "explode(sequence(1, length(reduced))) AS at")
    lower_symbols = "sequence(-1, ascii(substr(reduced, at, 1)) - 49)"
    edits = positions.selectExpr("*", f"explode({lower_symbols}) AS symbol")
    edits = append(edits, {"new_size": "size - int(symbol < 0)"})
    edited = "overlay(reduced, if(symbol < 0, '', char(48 + symbol)), at, 1)"
    key = _key("new_size", edited, "size - length(reduced) + at > new_size DIV 2")
    prefix_deletions = _exact_match_keys(
        words.filter("size > length(reduced)"), "(size - 1)"
    )
    return (
        _exact_match_keys(words)
        .union(prefix_deletions)
        .union(edits.selectExpr(key, "word", "n"))
    )


def _is_one_edit_apart(longer: str, shorter: str) -> str:
    """Build a SQL check that one substitution or deletion turns ``longer`` into ``shorter``.

    ``levenshtein`` takes quadratic time, so long words use binary search to locate the edit.
    """
    steps = array(str(1 << bit) for bit in reversed(range(31)))
    prefixes_match = f"left({longer}, same + step) = left({shorter}, same + step)"
    prefix_len = f"aggregate({steps}, 0, (same, step) -> if({prefixes_match}, same + step, same))"
    len_diff = f"(length({longer}) - length({shorter}))"
    suffixes_match = (
        f"substr({longer}, shared + 2) = substr({shorter}, shared + 2 - {len_diff})"
    )
    bisect_check = f"{longer} != {shorter} AND {len_diff} IN (0, 1) AND {let(suffixes_match, shared=prefix_len)}"
    levenshtein_check = f"levenshtein({longer}, {shorter}, 1) = 1"
    return (
        f"if(length({longer}) <= {_KEY_SYMBOLS}, {levenshtein_check}, {bisect_check})"
    )


def _find_similar_words(words: DataFrame, scratch: Scratch) -> DataFrame:
    """Collect the one-edit neighbours of each ``word`` into ``near``, omitting words with none.

    Neighbours are sorted by descending frequency, then by spelling.
    """
    exact_keys = _exact_match_keys(words).toDF("key", "other", "other_n")
    key_counts = scratch.store(
        aggregate(exact_keys, ["key"], {"rows": "count(*)"}).filter("rows > 1")
    )
    candidates = join_salted(
        exact_keys,
        _edit_neighbour_keys(words),
        "key",
        key_counts,
        strategy="shuffle_hash",
    )
    both_directions = """inline(array(
        struct(word, -other_n AS rarity, other),
        struct(other AS word, -n AS rarity, word AS other)))"""
    pairs = candidates.filter(_is_one_edit_apart("word", "other")).selectExpr(
        both_directions
    )
    aggregations = {"near": "sort_array(collect_set(struct(rarity, other)))"}
    return aggregate(pairs.repartition("word"), ["word"], aggregations)


def _resolve_root_forms(forms: DataFrame, min_count: int, dominance: int) -> DataFrame:
    """Add ``root`` by following ``form`` links transitively.

    Counts grow by a factor of at least ``dominance`` per link, so few iterations are needed.
    """
    links = forms.filter("form IS NOT NULL").selectExpr(
        "word AS node", "form AS component"
    )
    max_count = forms.agg(F.max("form_n")).first()[0] or 0
    resolved = append(forms, {"root": "coalesce(form, word)"})
    steps = 2
    while min_count * dominance**steps <= max_count:
        resolved = relabel(resolved, "root", links)
        steps = steps + 1
    return resolved


def group_spelling_variants(
    occurrences: DataFrame,
    min_letters: int = MIN_LETTERS,
    min_count: int = 2,
    dominance: int = 10,
    symbols: int = SYMBOLS,
) -> DataFrame:
    """Map spelling variants to their dominant forms.

    Returns one row per ``word`` with at least ``min_letters`` letters and ``min_count``
    occurrences. ``n`` is its row count in ``occurrences``, and ``n_near`` is the number of other
    qualifying words that differ by one inserted, deleted or substituted code point. ``form`` is the
    most frequent of these neighbours, with ties broken by code point order, provided its count
    ``form_n`` is at least ``dominance`` times ``n``; otherwise both are null. ``root`` is the last
    word in the chain of forms.

    Null words are dropped, words of any length are compared in full, other columns are ignored, and
    empty input returns no rows. ``symbols``, the reduced alphabet size, only affects performance.
    """
    if min(min_letters, min_count, symbols) < 1 or dominance < 2 or symbols > 64:
        raise ValueError(
            "Limits must be positive, dominance at least 2 and symbols at most 64"
        )
    long_words = occurrences.filter(f"length(word) >= {min_letters}")
    vocabulary = aggregate(long_words, ["word"], {"n": "count(*)"}).filter(
        f"n >= {min_count}"
    )
    with Scratch(occurrences.sparkSession) as scratch:
        num_partitions = get_shuffle_partitions(occurrences.sparkSession)
        words = scratch.store(_add_reduced_form(vocabulary, symbols)).repartition(
            num_partitions, "word"
        )
        with_neighbours = words.join(
            _find_similar_words(words, scratch), "word", "left"
        )
        best_match = f"if(-near[0].rarity >= {dominance} * n, near[0], NULL)"
        columns = {
            "form": f"{best_match}.other",
            "n_near": "bigint(coalesce(array_size(near), 0))",
            "form_n": f"-{best_match}.rarity",
        }
        forms = checkpoint_to_parquet(
            append(with_neighbours, columns).select("word", "n", *columns)
        )
    resolved = _resolve_root_forms(forms, min_count, dominance)
    return resolved.select("word", "form", "root", "n", "n_near", "form_n")
