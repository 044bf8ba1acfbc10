"""Synthetic labelled findings for bootstrapping a model before reviewed findings are available.

All values are generated from row ID hashes and dictionary words; none is a real credential.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    initcap,
    left,
    lit,
    map_from_arrays,
    pmod,
    regexp_replace,
    replace,
    right,
    sha2,
    split,
    transform,
    translate,
    unhex,
    upper,
    when,
)

from review_aspects.functions.arrays import evaluate_once

# Words commonly used in source code identifiers.
CODE_WORDS = """
    abstract access account api application array async base bean buffer builder cache class client
    config context count create data default delete error event factory file filter format get
    handler index input item key list load local manager map max message min model name new node
    number object output page path query read request response result return server service session
    set size source state string table text time token type update user util value view write
""".split()

# Text that can directly precede a candidate, by context.
_CONTEXTS = {
    "credential": [
        'token = "',
        "API_KEY=",
        "password: ",
        '"secret": "',
        "Authorization: Bearer ",
    ],
    "digest": [
        "commit ",
        "sha256: ",
        'checksum = "',
        "request id ",
        "data:image/png;base64,",
    ],
    "assignment": ['name = "', "value: ", "handler=", "import "],
    "quotation": ['"', "'", '| "'],
    "prose": ["", ". ", ", ", "(", "\n"],
}
_PATHS = [
    "",
    "src/app/main.py",
    "config/settings.yml",
    ".env",
    "web",
    "forum/thread",
    "notes.txt",
]
_TEST_PATHS = [
    "tests/test_login.py",
    "docs/setup.md",
    "examples/client.js",
    "fixtures/users.json",
]
_PLACEHOLDERS = [
    "your_api_key_here",
    "xxxxxxxxxxxxxxxxxxxx",
    "<YOUR-TOKEN>",
    "changeme",
    "${API_TOKEN}",
]

# (value type, contexts where it is a secret, contexts where it is not)
_LABEL_RULES = (
    ("hex", ["credential", "quotation"], ["digest", "prose"]),
    ("base64", ["credential", "quotation", "prose"], ["digest"]),
    ("alphanumeric", ["credential", "quotation", "assignment", "prose"], ["digest"]),
    ("prefixed", ["credential", "assignment", "prose"], []),
    ("access_key_id", ["credential", "digest", "prose"], []),
    ("password", ["credential"], []),
    ("uuid", ["credential"], ["digest", "assignment", "prose"]),
    ("number", [], ["assignment", "quotation", "prose"]),
    ("placeholder", [], ["credential"]),
    ("identifier", [], ["credential", "assignment", "quotation", "prose"]),
    ("long_word", [], ["credential", "quotation", "prose", "prose"]),
)


def generate_synthetic_findings(
    spark: SparkSession, dictionary: Sequence[str], num_rows: int = 8000
) -> DataFrame:
    """Generate rows of ``candidate``, ``before``, ``after``, ``path`` and ``is_secret``."""
    cases = [
        (value_type, context, context in secret_contexts)
        for value_type, secret_contexts, benign_contexts in _LABEL_RULES
        for context in secret_contexts + benign_contexts
    ]
    case_index = col("id") % len(cases)
    value_type, context, is_secret = (
        lit(list(column))[case_index] for column in zip(*cases)
    )
    values = _to_map_column(_generate_candidate_values(F.slice("words", 3, 7)))
    context_prefixes = _to_map_column(
        {name: _choose_by_hash(texts, name) for name, texts in _CONTEXTS.items()}
    )
    is_test_path = _hash_to_index(8, "tests") == 0
    path = when(is_test_path, _choose_by_hash(_TEST_PATHS, "path")).otherwise(
        _choose_by_hash(_PATHS, "path")
    )
    salts = lit(["before", "after", *[f"word {n}" for n in range(7)]])
    words = evaluate_once(
        transform(salts, lambda salt: _choose_by_hash(dictionary, salt))
    )
    base_df = spark.range(num_rows, numPartitions=1).withColumn("words", words)
    return base_df.select(
        values[value_type].alias("candidate"),
        concat(col("words")[0], lit(" "), context_prefixes[context]).alias("before"),
        concat(lit(" "), col("words")[1]).alias("after"),
        path.alias("path"),
        # Tests and docs often contain dummy keys, so only provider formats count as secrets there.
        (
            is_secret & (~is_test_path | value_type.isin("prefixed", "access_key_id"))
        ).alias("is_secret"),
    )


def _generate_candidate_values(words: Column) -> dict[str, Column]:
    hex_digest = sha2(col("id").cast("string"), 384)
    base64 = F.base64(unhex(hex_digest))
    alphanumeric = regexp_replace(base64, "[^A-Za-z0-9]", "")
    identifier_words = F.slice(words, 1, 2 + _hash_to_index(4, "words"))

    def vary_case(text: Column) -> Column:
        return array(text, text, initcap(text), upper(text))[_hash_to_index(4, "case")]

    suffixes = transform(
        words, lambda word: right(word, 2 + _hash_to_index(3, "syllable"))
    )
    camel_case = array_join(transform(identifier_words, lambda word: initcap(word)), "")
    delimited = replace(
        array_join(identifier_words, " "),
        lit(" "),
        _choose_by_hash("_-/.", "separator"),
    )
    return {
        "hex": vary_case(left(hex_digest, 16 + 4 * _hash_to_index(13, "size"))),
        "base64": left(base64, 24 + _hash_to_index(41, "size")),
        "alphanumeric": left(alphanumeric, 20 + _hash_to_index(30, "size")),
        "prefixed": concat(
            _choose_by_hash(
                ["ghp_", "sk-", "sk_live_", "xoxb-", "AIza", "hf_"], "prefix"
            ),
            left(alphanumeric, 24 + _hash_to_index(24, "size")),
        ),
        "access_key_id": concat(lit("AKIA"), upper(left(alphanumeric, lit(16)))),
        "password": concat(
            left(alphanumeric, 8 + _hash_to_index(8, "size")),
            _choose_by_hash("!#%&7", "mark"),
        ),
        "uuid": regexp_replace(
            hex_digest, "(.{8})(.{4})(.{4})(.{4})(.{12}).*", "$1-$2-$3-$4-$5"
        ),
        "number": left(
            translate(hex_digest, "abcdef", "123456"), 8 + _hash_to_index(16, "size")
        ),
        "placeholder": _choose_by_hash(_PLACEHOLDERS, "placeholder"),
        "identifier": when(_hash_to_index(3, "style") == 0, camel_case).otherwise(
            vary_case(delimited)
        ),
        "long_word": vary_case(array_join(suffixes, "")),
    }


def _to_map_column(entries: dict[str, Column]) -> Column:
    return map_from_arrays(lit(list(entries)), array(*entries.values()))


def _hash_to_index(num_choices: int, salt: Column | str) -> Column:
    return pmod(F.hash("id", lit(salt)), lit(num_choices))


def _choose_by_hash(choices: Sequence[str], salt: Column | str) -> Column:
    return split(lit("\t".join(choices)), "\t")[_hash_to_index(len(choices), salt)]
