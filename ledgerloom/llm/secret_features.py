"""Features that distinguish real credentials from placeholders, checksums and long identifiers."""

import string
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, greatest, lit, regexp_count, regexp_replace

# Patterns for credentials with a published format.
SECRET_PATTERNS = {
    "private_key": (
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*+"
        r"(?:-----END [A-Z ]{0,20}PRIVATE KEY-----)?"
    ),
    "aws_access_key": r"(?:AKIA|ASIA)[A-Z0-9]{16}(?![A-Za-z0-9])",
    "github_token": r"gh[pousr]_[A-Za-z0-9]{30,}+",
    "slack_token": r"xox[abprs]-[A-Za-z0-9-]{10,}+",
    "web_token": r"eyJ[\w-]{8,}+\.[\w-]{8,}+\.[\w-]{8,}+",
}

# Prefixes that indicate a secret of any format: assignment to a sensitive name, or a URL username.
ASSIGNMENT_PATTERN = (
    r"""(?i:password|passwd|pwd|secret|token|key|credentials?)["']?[ \t]{0,8}(?::=|=>|[:=])"""
    r"""[ \t]{0,8}["']?"""
)
URL_USER_PATTERN = r"://[^\s:/@]{1,64}:"

# Common English and source code words, which tend to make up benign values.
COMMON_WORDS = """
    access account admin and api app auth base bucket build cache change class client cloud code
    config connect content create data default delete demo dev dummy enter env error event example
    factory fake false field file for form get handler hash header hello here hidden host index
    input insert item key list load local log login main manager message model module name new none
    not null number object option output page pass password path placeholder private prod project
    provider public read redacted release remove replace report request required resource response
    result sample secret secure server service session set setting sign store string system table
    temp test text the this time todo token true type undefined update url user util value version
    view with word world write your
""".split()

# Context words suggesting that a nearby value is a credential, or that it is benign.
SECRET_WORDS = (
    "password passwd pwd secret token key credential auth bearer private".split()
)
BENIGN_WORDS = """
    example sample dummy placeholder fake commit revision checksum digest hash sha md5 etag uuid
    integrity trace public
""".split()

# Substrings of paths where credentials tend to be fake, and of paths where they tend to be real.
BENIGN_PATHS = "test spec fixture mock example sample doc readme lock vendor".split()
SENSITIVE_PATHS = "env config setting secret credential deploy prod".split()

_CHAR_CLASS_TRANSITION = (
    r"[a-z](?=[^a-z])|[A-Z](?=[^A-Z])|[0-9](?=[^0-9])|[^A-Za-z0-9](?=[A-Za-z0-9])"
)
_CHAR_CLASSES = ("[a-z]", "[A-Z]", "[0-9]", "[^A-Za-z0-9]")

# A variable, template placeholder or code expression that references a value stored elsewhere.
_VARIABLE_REFERENCE = (
    r"\A(?:\$[A-Z_]++|(?:\$\{|\{\{?|<|%\(?)[\w.-]++[}>%)]++s?|[A-Za-z_]++(?:\.[A-Za-z_]++)++)\z"
    r"|\A[a-z_.]{4,}+[(\[][A-Za-z_.]*+[)\]]?\z"
)
_SEQUENTIAL_CHAR_PAIRS = [*pairwise(string.ascii_lowercase), *pairwise(string.digits)]
_REPEATED_OR_SEQUENTIAL_CHAR = r"(?i)([^-])(?=\1)|" + "|".join(
    f"{char}(?={next_char})" for char, next_char in _SEQUENTIAL_CHAR_PAIRS
)


def features() -> dict[str, Column]:
    """Return named feature columns computed from ``value``, ``before``, ``after`` and ``path``.

    Null inputs are treated as empty strings, so no feature is ever null.
    """
    value, before, after, path = (
        coalesce(name, lit("")) for name in ("value", "before", "after", "path")
    )
    length = greatest(F.length(value), lit(1))

    def build_pattern(words: list[str]) -> str:
        return "(?i)" + "|".join(sorted(words, key=len, reverse=True))

    def count_matches(text: Column, pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    # Ignore words inside a hostname, which are not evidence about nearby values.
    benign_word_pattern = rf"(?<![A-Za-z.@])(?:{build_pattern(BENIGN_WORDS)})"
    non_dictionary_chars = F.length(
        regexp_replace(value, build_pattern(COMMON_WORDS), "")
    )
    return {
        "length": F.length(value),
        "class_changes": count_matches(value, _CHAR_CLASS_TRANSITION) / length,
        "repeats_and_steps": count_matches(value, _REPEATED_OR_SEQUENTIAL_CHAR)
        / length,
        "digit_share": count_matches(value, "[0-9]") / length,
        "capital_share": count_matches(value, "[A-Z]") / length,
        "symbol_share": count_matches(value, "[^A-Za-z0-9]") / length,
        "dictionary_coverage": (F.length(value) - non_dictionary_chars) / length,
        "character_classes": sum(
            value.rlike(char_class).cast("int") for char_class in _CHAR_CLASSES
        ),
        "is_reference": value.rlike(_VARIABLE_REFERENCE).cast("int"),
        "is_announced": before.rlike(
            rf"(?:{ASSIGNMENT_PATTERN}|{URL_USER_PATTERN})\z"
        ).cast("int"),
        "has_format": value.rlike(rf"\A(?:{'|'.join(SECRET_PATTERNS.values())})").cast(
            "int"
        ),
        "harmless_path": count_matches(path, build_pattern(BENIGN_PATHS)),
        "sensitive_path": count_matches(path, build_pattern(SENSITIVE_PATHS)),
        "secret_words_before": count_matches(before, build_pattern(SECRET_WORDS)),
        "harmless_words_before": count_matches(before, benign_word_pattern),
        "harmless_words_after": count_matches(after, benign_word_pattern),
    }
