"""PII candidate extraction and labeling functions for weak supervision.

Candidate extraction favours recall. Each labeler then votes 1 (PII), -1 (not PII) or 0 (abstain).
All patterns run in time linear in the text length.
"""

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

LABELERS = ("shape", "validity", "gazetteer", "context")
FEATURES = ("quoted", "assigned", "opens_line", "glued", "grouped", "mid_sentence")

# RE2 prefilter: only matching lines can contain a candidate. Candidates never span multiple lines.
TRIGGER_PATTERN = r"[0-9@]|[A-ZÀ-Þ][a-zß-ÿ]+ [A-ZÀ-Þ][a-zß-ÿ]"

_CONTEXT_CHARS = 40
_CONTEXT_WORDS = 3

# Gazetteers: common given names, and capitalised words that begin or end non-person names.
GIVEN_NAMES = frozenset(
    """Ahmed Alice Andrea Barbara Carlos Carmen Charles Claire Daniel David Elizabeth Emily Emma
    Fatima François Hans Jacques James Jane Javier Jean Jennifer John José Juan Julia Klaus Laura
    Linda Luis Maria María Marie Mark Mary Michael Mohammed Olivia Paul Peter Pierre Priya Richard
    Robert Sarah Sophie Susan Thomas Wei William Wolfgang""".split()
)
_PLACE_PREFIXES = (
    "The|New|North|South|East|West|United|Saint|San|Los|Las|La|Le|Les|Der|Die|Das|El"
)
_PLACE_SUFFIXES = (
    "Avenue|Bank|City|Company|County|Hospital|License|River|Street|University"
)

# Context words indicating that the following number or code is not PII.
_NON_PII_CUES = frozenset(
    "build checksum commit hash invoice isbn order release serial sku tracking version".split()
)


def _extract_digits(span: str) -> str:
    return re.sub("[^0-9]", "", span)


def _is_ip_address(span: str) -> bool:
    octets = (octet.lstrip("0") for octet in span.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _passes_luhn(span: str) -> bool:
    digits = [int(digit) for digit in reversed(_extract_digits(span))]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def _passes_mod_97(span: str) -> bool:
    compact = span.replace(" ", "")
    return (
        int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97 == 1
    )


class PiiKind(NamedTuple):
    """Extraction and labeling rules for one kind of PII.

    A match of `pattern` is a candidate if it passes `plausible`. If `decisive` is set, a candidate
    that passes `valid` is PII regardless of the votes. `shapes` and `gazetteer` are each a
    (positive, negative) pair of patterns, matched against the whole span. If `people` is set, the
    gazetteer also votes positive when the span contains a known name.
    """

    name: str
    pattern: str
    cues: str
    shapes: tuple[str | None, str | None] = (None, None)
    gazetteer: tuple[str | None, str | None] = (None, None)
    plausible: Callable[[str], bool] = bool
    valid: Callable[[str], bool | None] = lambda span: None
    decisive: bool = False
    people: bool = False


_PHONE_CUES = "call cell fax mobile phone tel telefon telephone teléfono téléphone"

KINDS = (
    PiiKind(
        "email",
        # The domain is optional only to avoid rescanning long runs of characters that lack one.
        r"[A-Za-z0-9._%+-]+(?:@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?",
        cues="contact correo courriel email mail mailto write",
        shapes=(r".+\.[A-Za-z]{2,}", r".+\.(?:gif|jpg|png|svg)"),
        gazetteer=(
            r".+@(?:gmail|gmx|hotmail|icloud|outlook|yahoo)\..+",
            "(?:info|no-?reply)@.+",
        ),
        plausible=lambda span: "@" in span,
        valid=lambda span: True,
        decisive=True,
    ),
    PiiKind(
        "ip",
        r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}",
        cues="address client host ip server",
        shapes=(None, r"[0-9](?:\.[0-9]){3}"),
        gazetteer=(None, r"(?:0|10|127|192\.168)\..+"),
        valid=_is_ip_address,
        decisive=True,
    ),
    PiiKind(
        "card",
        "[0-9](?:[ -]?[0-9])++",
        cues="amex card carte credit debit karte mastercard tarjeta visa",
        shapes=(
            r"\d{4}([ -])\d{4}\1\d{4}\1\d{4}|\d{4}([ -])\d{6}\2\d{5}",
            r"97[89][\d -]{10,14}",
        ),
        gazetteer=("(?:2[2-7]|3[4-8]|4|5[1-5]|6[025]).+", "[01789].+"),
        plausible=lambda span: 13 <= len(_extract_digits(span)) <= 19,
        valid=_passes_luhn,
        decisive=True,
    ),
    PiiKind(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        cues=_PHONE_CUES,
        shapes=(r"\+\d{1,3}[ -].+", r"\+\d+\.\d+"),
        plausible=lambda span: len(_extract_digits(span)) >= 7,
        valid=lambda span: 9 <= len(_extract_digits(span)) <= 15,
        decisive=True,
    ),
    PiiKind(
        "phone",
        r"(?<![0-9.-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![.-]?[0-9])",
        cues=_PHONE_CUES,
        shapes=(r"\(\d{3}\) ?\d{3}-\d{4}", None),
        gazetteer=(None, r"\(?8(?:00|33|44|55|66|77|88).+"),
        valid=lambda span: False if _extract_digits(span)[0] in "01" else None,
    ),
    PiiKind(
        "ssn",
        "(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?!-?[0-9])",
        cues="security social ssn taxpayer",
        gazetteer=(None, "078-05-1120|123-45-6789|219-09-9999"),
        valid=lambda span: not re.search("^(?:000|666|9)|-00-|-0000", span),
    ),
    PiiKind(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?\b",
        cues="account bank compte cuenta iban konto",
        shapes=(r"(?:\w{4} )+\w{1,4}", None),
        gazetteer=("(?:AT|BE|CH|DE|DK|ES|FI|FR|GB|IE|IT|LU|NL|PL|PT|SE).+", None),
        valid=_passes_mod_97,
    ),
    PiiKind(
        "secret",
        "(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{20,}",
        cues="apikey bearer credential key passwd password secret token",
        shapes=(r"(?=.*[a-z])(?=.*[A-Z])\w+", r"[a-z0-9]+(?:-[a-z0-9]+){3,}"),
        gazetteer=("(?:AIza|AKIA|ghp_|glpat-|sk_live_|xox[bp]-).+", None),
        plausible=lambda span: bool(
            re.search("[0-9]", span) and re.search("[A-Za-z]", span)
        ),
        valid=lambda span: False if len(set(span)) < 8 else None,
    ),
    PiiKind(
        "person",
        r"\b(?!(?:Dear|Dr|Frau|Herr|Mme|Mr|Mrs|Ms) )[A-ZÀ-Þ][a-zß-ÿ]++ [A-ZÀ-Þ][a-zß-ÿ]++\b",
        cues="dear dr frau herr mme mr mrs ms name patient signed",
        gazetteer=(None, f"(?:{_PLACE_PREFIXES}) .+|.+ (?:{_PLACE_SUFFIXES})"),
        people=True,
    ),
)
KIND_NAMES = tuple(dict.fromkeys(kind.name for kind in KINDS))


class Candidate(NamedTuple):
    """A span within a line, with its index into `KINDS`, labeler votes and surface features."""

    kind: int
    start: int
    end: int
    certain: bool
    votes: tuple[int, ...]
    features: tuple[bool, ...]


def find_candidates(
    line: str, names: frozenset[str] = GIVEN_NAMES
) -> Iterator[Candidate]:
    """Yield the candidates in a line, skipping uncertain spans contained in a `certain` span."""
    candidates = [
        _label_candidate(kind_index, line, *match.span(), names)
        for kind_index, kind in enumerate(KINDS)
        for match in re.finditer(kind.pattern, line)
        if kind.plausible(match[0])
    ]
    max_certain_end = 0
    for candidate in sorted(candidates, key=lambda c: (c.start, not c.certain)):
        if candidate.certain:
            max_certain_end = max(max_certain_end, candidate.end)
        if candidate.certain or candidate.end > max_certain_end:
            yield candidate


def _label_candidate(
    kind_index: int, line: str, start: int, end: int, names: frozenset[str]
) -> Candidate:
    kind, span = KINDS[kind_index], line[start:end]
    left_context = line[max(start - _CONTEXT_CHARS, 0) : start]
    next_char = line[end : end + 1]
    is_valid = kind.valid(span)
    has_known_name = kind.people and not names.isdisjoint(span.split())
    votes = (
        _pattern_vote(span, *kind.shapes),
        {True: 1, None: 0, False: -1}[is_valid],
        _pattern_vote(span, *kind.gazetteer) or int(has_known_name),
        _context_vote(left_context, kind.cues.split()),
    )
    features = (
        left_context.endswith(tuple("\"'<([")),
        left_context.rstrip("\"' ").endswith(("=", ":")),
        not left_context.strip(),
        left_context[-1:].isalnum() or next_char.isalnum(),
        not span.isalnum(),
        left_context.rstrip()[-1:].islower(),
    )
    return Candidate(
        kind_index, start, end, kind.decisive and bool(is_valid), votes, features
    )


def _pattern_vote(
    span: str, positive_pattern: str | None, negative_pattern: str | None
) -> int:
    if negative_pattern and re.fullmatch(negative_pattern, span):
        return -1
    return int(bool(positive_pattern and re.fullmatch(positive_pattern, span)))


def _context_vote(left_context: str, cues: list[str]) -> int:
    """Vote using the nearest cue among the `_CONTEXT_WORDS` words before the span, or abstain."""
    for word in reversed(
        re.findall(r"[^\W\d_]+", left_context.lower())[-_CONTEXT_WORDS:]
    ):
        if word in cues or word in _NON_PII_CUES:
            return 1 if word in cues else -1
    return 0
