"""Tests that PII detection matches the reference regexes and that quasi-identifiers are masked.

All addresses, numbers and names in this module are synthetic.
"""

import re
from random import Random

from floorboard.llm.personal_data import sanitise
from tests.comparing import assert_same_rows


def extract_digits(match):
    return [int(digit) for digit in re.findall("[0-9]", match)]


def is_card(match):
    digits = extract_digits(match)[::-1]
    doubled = [sum(divmod(2 * digit, 10)) for digit in digits[1::2]]
    return 12 <= len(digits) <= 19 and (sum(digits[::2]) + sum(doubled)) % 10 == 0


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}


def plain_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_entities_match_reference_detectors(documents):
    rng = Random(1)
    parts = [
        "a@b.c",
        "_d@e.f",
        "1.2.3.4",
        "255.256",
        "4111 1111-1111 1111",
        "+1 (202) 555-0143",
    ]
    parts += ["000000000000", "+0", ".", " ", "-", "@", "9", "😀", "é", "\n", "x"]
    texts = [None, "", *["".join(rng.choices(parts, k=12)) for _ in range(400)]]
    rows = sanitise(documents(texts, "spans kind start term copies")).collect()
    assert_same_rows(
        [
            (row.doc_id, [span[:3] for span in row.spans if span.kind != "term"])
            for row in rows
        ],
        list(enumerate(map(plain_spans, texts))),
    )


def test_masking_handles_overlaps_duplicates_and_long_runs(documents):
    long_runs = "7" * 100_000 + " and " + "w" * 100_000 + "@ "
    cases = [
        (1, "😀\ufeff 1.2.3.4@x.yz\ufeff é 10.0.0.1", "😀\ufeff [EMAIL]\ufeff é [IP]"),
        (2, "+3782 822463 10005.", "[PHONE]."),
        (2, "+3782 822463 10005.", "[PHONE]."),
        (None, "a@b" + ".c" * 50_000, "[EMAIL]"),
        (4, long_runs + "é a@b.cd " * 10_000, long_runs + "é [EMAIL] " * 10_000),
        (5, None, ""),
    ]
    masked = sanitise(documents([case[:2] for case in cases])).select("doc_id", "text")
    assert_same_rows(masked.collect(), [(n, expected) for n, _, expected in cases])


def test_generalises_or_removes_quasi_identifiers(documents):
    pii_texts = [
        f"{verb} Zyxa Marlowe, to z@example.org" for verb in ("Ask", "Tell", "See")
    ]
    duplicates = ["Quib wrote to q@example.org"] * 3
    background = ["Zyxa is a name", *["Ask to tell the market, see"] * 200]
    texts = [*pii_texts, *pii_texts, *duplicates, "MARLOWE has 10.0.0.1", *background]
    sanitised = [
        row.text for row in sanitise(documents(texts)).orderBy("doc_id").collect()
    ]
    assert sanitised[0] == "Ask [REMOVED] mar*, to [EMAIL]"
    expected_tail = ["mar* has [IP]", "[REMOVED] is a name", *background[1:]]
    assert sanitised[6:] == [*["Quib wrote to [EMAIL]"] * 3, *expected_tail]


def test_masks_quasi_identifier_in_documents_without_its_entity(documents):
    background = ["An ordinary org, for example"] * 20
    texts = ["odalys@example.org", "Ask Odalys", "Ask Odalys", *background]
    rows = sorted(sanitise(documents(texts), max_disclosure=0.6).collect())
    assert [row.text for row in rows] == [
        "[EMAIL]",
        "Ask [REMOVED]",
        "Ask [REMOVED]",
        *background,
    ]
    assert [span[:3] for span in rows[1].spans] == [("term", 4, 10)]


def test_reports_code_point_offsets_for_every_term_occurrence(documents):
    mentions = "Odalys, 😀 𝒜é odalys ODALYS and then odalys"
    padding = "!" * 200_000
    texts = [
        "odalys@example.org",
        mentions + padding,
        *["An ordinary org, for example"] * 20,
    ]
    rows = sorted(sanitise(documents(texts), max_disclosure=0.6).collect())
    assert rows[1].text == re.sub("(?i)odalys", "[REMOVED]", mentions) + padding
    assert [span[1:3] for span in rows[1].spans] == [
        (0, 6),
        (13, 19),
        (20, 26),
        (36, 42),
    ]


def test_context_covers_whole_document_unless_limited(documents):
    fillers = ["and so on " * n for n in (10, 11, 12)]
    pii_texts = [f"Zyxa {filler}10.0.0.1, 10.0.0.2" for filler in fillers]
    docs = documents([*pii_texts, *["and so on"] * 20])
    masked = [f"{filler}[IP], [IP]" for filler in fillers]
    for context_words, name in ((None, "[REMOVED]"), (20, "Zyxa")):
        rows = sorted(sanitise(docs, context_words=context_words).collect())
        expected = [f"{name} {rest}" for rest in masked] + ["and so on"] * 20
        assert [row.text for row in rows] == expected


def test_masks_rare_name_matching_email_in_single_document(documents):
    pii_text = "Odalys Brown of Quibton reads odalys.brown@example.org"
    background = ["A brown coat, for example", *["An ordinary brown day"] * 50]
    rows = sorted(sanitise(documents([pii_text, *background], "own_terms")).collect())
    assert [row.text for row in rows] == [
        "[REMOVED] Brown of Quibton reads [EMAIL]",
        *background,
    ]
    assert [span[:3] for span in rows[0].spans] == [("term", 0, 6), ("email", 30, 54)]


def test_masks_protected_entities_and_their_quasi_identifiers(documents):
    spellings = ["Grün fever", "GRÜN\n fever", "grün  FEVER"]
    medical_texts = [f"Take veltrazine for {spelling}." for spelling in spellings]
    background = ["Immergrün and grüner", "DrX Q", *["Take velvet for a coat"] * 200]
    docs = documents([*medical_texts, "Dr. Q met Grün", *background], "protected")
    rows = sorted(
        sanitise(docs, protected=["grün", "Grün fever", "Dr. Q", " "]).collect()
    )
    masked = ["Take vel* for [PROTECTED]."] * 3 + ["[PROTECTED] met [PROTECTED]"]
    assert [row.text for row in rows] == masked + background
    assert [span[:3] for span in rows[0].spans] == [
        ("term", 5, 15),
        ("protected", 20, 30),
    ]
