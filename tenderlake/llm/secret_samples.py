"""Generate labelled training samples for the secret scanner's model from an unlabelled corpus."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    elt,
    explode,
    initcap,
    inline,
    isnotnull,
    lit,
    lower,
    pmod,
    sha1,
    split,
    struct,
    translate,
    unhex,
    upper,
    when,
    xxhash64,
)

from tenderlake.llm.columns import extract_matches
from tenderlake.llm.secret_scan import BASE_PATTERNS, TOKEN_CHARACTER

# Common words in code identifiers, config keys and paths.
IDENTIFIER_WORDS = """
    abstract access account action adapter add address api application archive argument array async attribute auth
    backup base binary block body buffer build byte cache callback change check child class client close code column
    command config connection content context copy count create current data debug default delete description
    directory display document download element empty enable encoding end error event exception execute factory field
    file filter find flag font format from function get global graph group handler has header host http id image index
    info init input instance invalid is item job json key keyword layout length level library line link list load local
    lock log manager map max memory message method min model module name network new next node not null number object
    of offset open option order output package page parameter parse path policy process project property provider proxy
    public query queue read record remove request resource response result row run schema search service session set
    size socket source sql start state status stream string support system table task test text thread time timeout to
    type unknown update url user util value version view warning width window with worker write zone
""".split()

# Extra synthetic samples per class, so that a small corpus still yields enough training data.
_BASELINE_SAMPLES = 20_000
_MIN_SAMPLE_LENGTH = 8


def _random_index(seed: Column, salt: str, num_choices: int) -> Column:
    return pmod(xxhash64(seed, lit(salt)), lit(num_choices)).cast("int")


def _random_identifier(seed: Column) -> Column:
    """Generate an identifier from three common words, using a standard naming convention."""
    vocabulary = split(lit(" ".join(IDENTIFIER_WORDS)), " ")
    words = [
        vocabulary[_random_index(seed, f"word {position}", len(IDENTIFIER_WORDS))]
        for position in range(3)
    ]
    capitalised = [initcap(word) for word in words]
    styles = [
        concat(words[0], *capitalised[1:]),
        concat(*capitalised),
        concat_ws("_", *words),
        upper(concat_ws("_", *words)),
        concat_ws("-", *words, _random_index(seed, "number", 2100).cast("string")),
        concat_ws("/", *words[:2], capitalised[2]),
    ]
    return elt(_random_index(seed, "style", len(styles)) + 1, *styles)


def _random_string(seed: Column) -> Column:
    """Generate a synthetic secret by encoding the seed's hash in an alphabet commonly used for keys."""
    hexadecimal = sha1(seed)
    base64 = F.base64(unhex(hexadecimal))
    base62 = translate(base64, "+/", "")
    encodings = [
        base64,
        translate(base64, "+/", "-_"),
        base62,
        upper(base62),
        lower(base62),
        hexadecimal,
    ]
    return elt(_random_index(seed, "alphabet", len(encodings)) + 1, *encodings)


def bootstrap_samples(docs: DataFrame) -> DataFrame:
    """Build training samples (``token``, ``is_secret``) from the distinct long tokens in the corpus.

    Tokens that match a known secret pattern are labelled positive, and word-like tokens negative. The rest are
    excluded from training and left for the model to classify. Each token also seeds one synthetic secret and one
    synthetic identifier, which keeps the classes balanced at any corpus size.
    """
    token = col("token")
    tokens = docs.select(
        explode(
            extract_matches("text", f"{TOKEN_CHARACTER}{{{_MIN_SAMPLE_LENGTH},}}")
        ).alias("token")
    )
    baseline = docs.sparkSession.range(_BASELINE_SAMPLES).select(
        col("id").cast("string")
    )
    is_known_secret = token.rlike(
        f"^({BASE_PATTERNS['access'].regex}|{BASE_PATTERNS['hex'].regex})$"
    )
    label = when(is_known_secret, True).when(
        token.rlike("^([A-Z]?[a-z]+|[A-Z]+)$"), False
    )
    samples = [
        (token, label),
        (_random_string(token), lit(True)),
        (_random_identifier(token), lit(False)),
    ]
    labelled = array(
        *(
            struct(value.alias("token"), is_secret.alias("is_secret"))
            for value, is_secret in samples
        )
    )
    return (
        tokens.distinct()
        .union(baseline)
        .select(inline(labelled))
        .filter(isnotnull("is_secret"))
    )
