import base64
import bz2
import gzip
import lzma
import zlib
from urllib.parse import quote, quote_plus

import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st

from ogive.llm import layers, queries
from ogive.llm.secret_scan import find_secrets, redact_secrets, scan_secrets
from tests.llm import brute_force
from tests.llm.support import collect_sorted_by_id, column, documents, prose

# All credentials in this file are fake.
SECRET = b"password=hunter2hunter2"
FRAGMENTS = [
    "token",
    "API_KEY",
    "ſecret",
    "toKen",
    "=",
    ":",
    " ",
    '"',
    "abc",
    "AKIA",
    "0123456789AB",
    "0123456789ab",
    "é",
    "\n",
]


def url(data):
    return quote(data, safe="").encode()


def utf16(data):
    return data.decode().encode("utf-16-le")


def make_escape_encoder(template):
    return lambda data: "".join(template.format(byte) for byte in data).encode()


ENCODING_CHAINS = {
    "url": [url],
    "url>url": [url, url],
    "unicode": [make_escape_encoder("\\u{:04x}")],
    "unicode>unicode": [make_escape_encoder("&#{};"), make_escape_encoder("\\x{:02x}")],
    "base64": [base64.b64encode],
    "base64>base64>base64": [base64.urlsafe_b64encode] * 3,
    "base64>unicode": [
        lambda data: "\u200b".join(chr(byte + 0xFEE0) for byte in data).encode(),
        base64.b64encode,
    ],
    "utf16": [utf16],
    "base64>utf16": [utf16, base64.b64encode],
    "base64>gzip": [gzip.compress, base64.b64encode],
    "base64>gzip>utf16": [utf16, gzip.compress, base64.b64encode],
    "base64>xz>zlib": [zlib.compress, lzma.compress, base64.b64encode],
    "base64>zstd>bzip2": [bz2.compress, zstandard.compress, base64.b64encode],
    "url>base64>gzip>url": [
        url,
        gzip.compress,
        base64.b64encode,
        make_escape_encoder("%{:02X}"),
    ],
}


def apply_encodings(chain, data=SECRET):
    for encoder in ENCODING_CHAINS[chain]:
        data = encoder(data)
    return data.decode()


@settings(deadline=None, max_examples=300)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_plaintext_spans_are_leftmost_matches(text):
    plaintext_spans = [span[:3] for span in find_secrets(text) if not span.layers]
    assert plaintext_spans == brute_force.pattern_spans(
        text, brute_force.SECRET_PATTERNS
    )


def test_encoded_secrets_map_to_source_offsets(spark):
    actual = column(
        scan_secrets(
            documents(
                spark,
                [f"Voilà 😀 {apply_encodings(chain)} fin" for chain in ENCODING_CHAINS],
            )
        ),
        "spans",
    )
    for chain, spans in zip(ENCODING_CHAINS, actual, strict=True):
        assert spans == [
            {
                "kind": "assign",
                "start": 8,
                "end": 8 + len(apply_encodings(chain)),
                "layers": chain,
            }
        ]


def test_span_in_long_base64_covers_only_encoded_secret():
    text = (
        "see https://example.org/x/"
        + base64.encodebytes(b"harmless " * 12 + SECRET + b" harmless" * 12).decode()
    )
    (span,) = find_secrets(text.replace("/x/", "/x/\n"))
    assert (
        base64.b64decode(text.replace("/x/", "/x/\n")[span.start : span.end] + "=")
        == SECRET
    )
    assert [
        span.layers
        for span in find_secrets("example.org/x/" + apply_encodings("base64"))
    ] == ["base64"]


def test_decodes_utf16_with_bom_in_both_byte_orders():
    for encoding in ("utf-16-le", "utf-16-be"):
        text = base64.b64encode(f"\ufeff{SECRET.decode()}".encode(encoding)).decode()
        assert [(span.end, span.layers) for span in find_secrets(text)] == [
            (len(text), "base64>utf16")
        ]


def test_decodes_plus_as_space_in_form_fields():
    text = "body=" + quote_plus('{"token": "hunter2hunter2"}')
    assert [text[span.start : span.end] for span in find_secrets(text)] == [
        "token%22%3A+%22hunter2hunter2"
    ]


@pytest.mark.parametrize(
    "compress",
    [gzip.compress, zlib.compress, bz2.compress, lzma.compress, zstandard.compress],
)
def test_detects_secret_split_across_compressed_members(compress):
    members = prose(300, 0).encode(), b"", SECRET[:6], SECRET[6:]
    text = base64.b64encode(b"".join(map(compress, members))).decode()
    assert [span[:3] for span in find_secrets(text)].count(
        ("assign", 0, len(text))
    ) == 1


@pytest.mark.parametrize("compress", [gzip.compress, zlib.compress, lzma.compress])
def test_detects_secret_before_corrupted_trailer(compress):
    # Synthetic test data, corrupted on purpose.
    compressed = compress(prose(300, 0).encode() + SECRET)
    for corrupted in (compressed[:-4], compressed[:-4] + b"oops"):
        assert [
            span.kind for span in find_secrets(base64.b64encode(corrupted).decode())
        ] == ["assign"]


@pytest.mark.parametrize("compress", [gzip.compress, zstandard.compress])
def test_decompression_limit_is_shared_across_members(compress):
    # Synthetic decompression bomb, built for this test.
    bomb = base64.b64encode(
        compress(bytes(layers.MAX_DECOMPRESSED_BYTES // 2)) * 50
    ).decode()
    assert [span[:3] for span in find_secrets(bomb)] == [("opaque", 0, len(bomb))]


def test_scan_terminates_on_decoder_cycle(monkeypatch):
    def reverse(layer):
        yield layers.Layer(
            layer.data[::-1],
            "reverse",
            layer,
            lambda start, end: (len(layer.data) - end, len(layer.data) - start),
        )

    monkeypatch.setattr("ogive.llm.secret_scan.unwrap", reverse)
    assert find_secrets("ab " + SECRET[::-1].decode()) == [
        ("assign", 3, 3 + len(SECRET), "reverse")
    ]


def test_inputs_exceeding_decode_limits_are_reported_as_opaque():
    # Synthetic adversarial inputs, built for this test.
    bomb = base64.b64encode(
        gzip.compress(bytes(layers.MAX_DECOMPRESSED_BYTES + 1))
    ).decode()
    assert [span[:3] for span in find_secrets(f"a {bomb} b")] == [
        ("opaque", 2, 2 + len(bomb))
    ]
    assert [span.kind for span in find_secrets("&" + "amp;" * 500)] == ["opaque"]


def test_benign_and_malformed_encodings_are_not_flagged():
    corrupted = base64.b64encode(gzip.compress(SECRET)[:10] + b"\xff" * 30).decode()
    for text in (
        prose(3000, 0),
        "100%25 &amp; &nosuch; \\ud800 \\U000fffff",
        apply_encodings("base64>gzip", b"nothing"),
        corrupted,
    ):
        assert find_secrets(text) == []


def test_redaction_removes_secrets_and_updates_length(spark):
    texts = [
        f'a token = "{"ab12" * 10}" b {apply_encodings("base64")} é',
        "clean",
        None,
    ]
    redacted_df = redact_secrets(documents(spark, texts, n_chars=[0, 99, None]))
    expected = 'a [REDACTED]" b [REDACTED] é'
    assert [
        (row["text"], row["n_chars"]) for row in collect_sorted_by_id(redacted_df)
    ] == [
        (expected, len(expected)),
        ("clean", 99),
        (None, None),
    ]


def test_secret_spans_query_matches_brute_force_summary(spark, small_data_dir, corpus):
    for document, row in zip(
        corpus,
        collect_sorted_by_id(queries.secret_spans(spark, small_data_dir)),
        strict=True,
    ):
        assert (
            row.items()
            >= brute_force.summarize_spans(
                document["text"], brute_force.SECRET_PATTERNS
            ).items()
        )
