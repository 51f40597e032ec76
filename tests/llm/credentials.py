"""Test documents with secrets and similar non-secrets. All come from a seeded RNG; none is real."""

import base64
import random
import string
import textwrap
import uuid
from collections import Counter

from ledgerloom.llm.secret_scan import scan_secrets
from tests.llm.corpus import make_docs_df, prose

ALPHANUMERIC = string.ascii_letters + string.digits


def _random_string(draw, alphabet, length):
    return "".join(draw.choices(alphabet, k=length))


def _generate_private_key(draw):
    key_type = draw.choice(["", "RSA ", "EC "])
    body = textwrap.fill(
        base64.b64encode(draw.randbytes(draw.randint(48, 1_700))).decode(), 64
    )
    return f"-----BEGIN {key_type}PRIVATE KEY-----\n{body}\n-----END {key_type}PRIVATE KEY-----"


def _generate_jwt(draw):
    claims = (
        f'{{"user":{draw.randrange(10**6)},"exp":{draw.randrange(10**10)}}}'.encode()
    )
    parts = b'{"alg":"HS256","typ":"JWT"}', claims, draw.randbytes(32)
    return ".".join(
        base64.urlsafe_b64encode(part).decode().rstrip("=") for part in parts
    )


def _generate_weak_password(draw):
    word = draw.choice(["Summer", "Tiger", "Liverpool", "Maple", "Orange"])
    return f"password = {word}{draw.randint(1950, 2024)}{draw.choice('!#*')}"


SECRET_GENERATORS = {
    "private key": _generate_private_key,
    "web token": _generate_jwt,
    "chosen password": _generate_weak_password,
    "drawn password": lambda draw: f'pwd: "{_random_string(draw, ALPHANUMERIC + "!@#$%^&*", 14)}"',
    "cloud secret": lambda draw: f"SECRET_ACCESS_KEY={_random_string(draw, ALPHANUMERIC + '+/', 40)}",
    "access key": lambda draw: "AKIA"
    + _random_string(draw, string.ascii_uppercase + "234567", 16),
    "vendor token": lambda draw: draw.choice(["gho_", "xoxp-"])
    + _random_string(draw, ALPHANUMERIC, 36),
    "url password": lambda draw: f"postgres://app:{_random_string(draw, ALPHANUMERIC, 16)}@db.invalid",
}
NON_SECRET_GENERATORS = {
    "commit": lambda draw: f"commit {draw.randbytes(20).hex()}",
    "identifier": lambda draw: f"request {uuid.UUID(bytes=draw.randbytes(16))}",
    "placeholder": lambda draw: "api_key = "
    + draw.choice(
        [
            "<your-key>",
            "${SERVICE_KEY}",
            "x" * draw.randint(8, 30),
            "insert_key_here",
            "app.key",
        ]
    ),
}


def make_secret_detection_docs(spark, seeds):
    """Create one document per seed and generator, with each seed's secrets first."""
    return make_docs_df(
        spark,
        [
            f"{prose(seed, 9)} {generate(random.Random(seed))} {prose(seed + 1, 9)}"
            for seed in seeds
            for generate in (SECRET_GENERATORS | NON_SECRET_GENERATORS).values()
        ],
    )


def assert_detects_secrets(spark, forest):
    """Assert at least 90% recall per secret type and no false positives, on 50 documents each."""
    doc_types = [*SECRET_GENERATORS, *NON_SECRET_GENERATORS]
    findings = (
        scan_secrets(make_secret_detection_docs(spark, range(50)), forest)
        .filter("is_secret")
        .collect()
    )
    flagged_counts = Counter(
        doc_types[doc_id % len(doc_types)]
        for doc_id in {row.doc_id for row in findings}
    )
    assert (
        set(flagged_counts) == set(SECRET_GENERATORS)
        and min(flagged_counts.values()) >= 45
    ), flagged_counts
