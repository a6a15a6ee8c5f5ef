"""PII candidate generation and labeling functions for weak supervision.

Candidate generation favours recall. Each labeler votes `YES`, `NO` or `ABSTAIN` and may be noisy:
its accuracy is estimated from its agreement with the other labelers.
"""

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

from feedback_lake.llm.spans import Span

YES, ABSTAIN, NO = 1, 0, -1

RULE_KINDS = ("email", "ip", "card", "phone")

_CONTEXT_CHARS = 40

# Gazetteers: common given names and surnames, and words indicating a phrase is not a person's name.
_GIVEN_NAMES = """
ahmed alejandro alice amanda ana andrea andrew anna anne antonio barbara brian camille carlos carmen
charles chloe christopher claire daniel david elena elizabeth emily emma fatima francisco george
hans helen isabel jacques james jane javier jean jennifer jessica john jose josé joseph juan julia
karen kevin klaus laura linda lisa louis lucas luis manuel maria maría marie mark mary matthew
michael michel mohammed nancy nicolas olivia patricia paul pedro peter philippe pierre priya richard
robert sabine sarah sofia sophie stefan steven susan thomas ursula wei william wolfgang yuki
""".split()
_SURNAMES = """
anderson becker bernard brown chen clark davis doe dubois durand fernandez fischer garcia garcía
gonzalez harris hernandez jackson johnson jones khan kim kumar lee lewis lopez martin martinez meyer
miller moore moreau müller nguyen patel perez petit robinson rodriguez sanchez schmidt schneider
singh smith taylor thompson wagner walker wang weber williams wilson zhang
""".split()
_NON_PERSON_WORDS = """
airport and avenue bank city college company county for general hospital hotel inc institute lake
license ltd museum new north of park public river road saint san school south state street the this
united university version west
""".split()

_TITLE = r"(?:Mr|Mrs|Ms|Mx|Dr|Prof|Herr|Frau|Mme|Sr|Sra)\.? "
_CAPITALISED = r"[A-ZÀ-ÖØ-Þ][a-zß-öø-ÿ]{1,20}"
_AT = r"(?: ?[\[(]at[\])] ?| at |@)"
_DOT = r"(?: ?[\[(]dot[\])] ?| dot )"
_DOMAIN = rf"[\w-]{{1,63}}(?:(?:{_DOT}|\.)\w{{2,63}}){{1,4}}"

_EMAIL = re.compile(r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_EMAIL_FROM_WORD_START = re.compile(rf"(?<![A-Za-z0-9._%+-]){_EMAIL.pattern}")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


class Candidate(NamedTuple):
    """A text span that may be PII, with its surrounding context."""

    kind: str
    start: int
    end: int
    value: str
    before: str
    after: str


def _digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def _is_ip(value: str) -> bool:
    octets = (octet.lstrip("0") or "0" for octet in value.split("."))
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card(value: str) -> bool:
    digits = _digits(value)
    luhn_terms = (int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(digits)))
    return (
        13 <= len(digits) <= 19
        and sum(sum(divmod(x, 10)) for x in luhn_terms) % 10 == 0
    )


def _is_phone(value: str) -> bool:
    return 9 <= len(_digits(value)) <= 15


def _is_any_ip(value: str) -> bool:
    return (
        value.count(":") == 7 or value.count("::") == 1
        if ":" in value
        else _is_ip(value)
    )


def _is_social_security_number(value: str) -> bool:
    return bool(
        re.fullmatch(r"(?!000|666|9)\d{3}(?!00)\d\d(?!0000)\d{4}", _digits(value))
    )


@dataclass(frozen=True)
class PiiKind:
    """Labeler configuration for one kind of PII. All fields except `is_valid` are regexes.

    `proposal` matches candidates, and `sign` is a prefilter that a text must match first. `usual`
    is the standard format. `listed` is the gazetteer, `harmless` is the allowlist, and `cues`
    matches context keywords that precede a value.
    """

    sign: str
    proposal: str
    usual: str
    cues: str
    listed: str | None = None
    harmless: str | None = None
    is_valid: Callable[[str], bool] | None = None


KINDS = {
    "email": PiiKind(
        sign=r"[\[(](?:at|dot)[\])]| dot ",
        proposal=rf"(?<![\w.+-])[\w.+-]{{1,64}}{_AT}{_DOMAIN}",
        usual=rf".*[\[(]at[\])].*|.*{_DOT}.*",
        cues="contact|e-?mail|mail|reach|write",
        listed=r"\b(?:com|de|edu|es|fr|gov|io|net|org|uk)$",
        harmless=r"^(?:admin|info|no-?reply|postmaster|sales|support|webmaster)\b",
    ),
    "ip": PiiKind(
        sign=r"[0-9A-Fa-f]:[0-9A-Fa-f]{0,4}:",
        proposal=r"(?<![\w:])[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{0,4}){2,7}(?<!:)(?![\w:])",
        usual=r"[23Ff][0-9A-Fa-f]{3}:.*",
        cues="address|client|from|host|ip|ipv6",
        listed=r"^(?:2001|2[4-8a-c]0[0-9a-f]):",
        harmless=r"^(?:fe80|ff0[0-9a-f]):",
        is_valid=_is_any_ip,
    ),
    "card": PiiKind(
        sign=r"[0-9]{4}",
        proposal=r"(?<![\w.])[0-9]{4}(?:(?:[ .-]?[0-9]{4}){3}|[ .-]?[0-9]{6}[ .-]?[0-9]{5})(?!\w)",
        usual=r"[0-9]{4}([ .-])[0-9]{4,6}(?:\1[0-9]{4,5}){1,2}",
        cues="amex|card|carte|credit|debit|karte|mastercard|tarjeta|visa",
        listed=r"^(?:2[2-7]|3[457]|4|5[1-5]|6011|62|65)",
        harmless=r"^[01789]",
        is_valid=_is_card,
    ),
    "phone": PiiKind(
        sign=r"[0-9]{2}[ .)-]*[0-9]{2}",
        proposal=r"(?<![\w.+-])\(?[0-9]{2,5}\)?(?:[ .-]?[0-9]{2,8}+){1,4}(?![\w-])",
        usual=r"(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}|\(?0[1-9][0-9 .)-]{8,14}",
        cues="call|cell|fax|mobile|phone|tel|telefon|teléfono|telephone|téléphone|whatsapp",
        harmless=r"^\(?0?8(?:00|33|44|55|66|77|88)",
        is_valid=_is_phone,
    ),
    "national_id": PiiKind(
        sign=r"[0-9]{4}",
        proposal=r"(?<![\w.-])[0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4}(?![\w-])",
        usual=r"[0-9]{3}-[0-9]{2}-[0-9]{4}",
        cues="social security|ssn|taxpayer",
        is_valid=_is_social_security_number,
    ),
    "address": PiiKind(
        sign=r"[0-9] [A-ZÀ-Þ]",
        proposal=rf"(?<![\w.-])[0-9]{{1,5}}(?: {_CAPITALISED}){{2,4}}\b",
        usual=r".* (?:Ave|Avenue|Blvd|Boulevard|Court|Drive|Lane|Rd|Road|St|Street|Way)",
        cues="address|deliver|lives?|living|moved|resides?|ship",
        listed=r"\b(?:church|elm|high|hill|lake|main|maple|mill|oak|park|pine|station)\b",
    ),
    "name": PiiKind(
        sign=rf"{_CAPITALISED} {_CAPITALISED}|{_TITLE}",
        proposal=rf"\b(?:{_TITLE}|{_CAPITALISED} ){_CAPITALISED}(?: {_CAPITALISED}){{0,2}}\b",
        usual=rf"{_TITLE}.*|(?:\S+ )?(?i:{'|'.join(_GIVEN_NAMES)}) \S+(?: \S+)?",
        cues="author|contact|customer|dear|name|named|patient|regards|signed|sincerely",
        listed=rf"\b(?:{'|'.join([*_GIVEN_NAMES, *_SURNAMES])})\b",
        harmless=rf"\b(?:{'|'.join(_NON_PERSON_WORDS)})\b",
    ),
}

# Keywords that precede non-PII numbers and names, and units that follow quantities.
_NON_PII_CUES = (
    "build|chapter|invoice|isbn|item|model|order|part|serial|sku|total|tracking|version"
)
_UNITS = "bytes|dollars|euros|items|kg|km|ms|people|times|units|views"

# Texts that do not match this pattern cannot contain a rule match or a candidate.
PREFILTER_PATTERN = "|".join(["[0-9@]", *(kind.sign for kind in KINDS.values())])


def rule_spans(text: str) -> list[Span]:
    """Return spans of well-formed addresses and numbers, which are PII regardless of the votes."""
    spans = (
        [Span("email", *email.span()) for email in _find_emails(text)]
        if "@" in text
        else []
    )
    if re.search("[0-9]", text):
        rules = (
            ("ip", _IP, _is_ip),
            ("card", _CARD, _is_card),
            ("phone", _PHONE, _is_phone),
        )
        for kind, pattern, is_valid in rules:
            spans += [
                Span(kind, *match.span())
                for match in pattern.finditer(text)
                if is_valid(match[0])
            ]
    return spans


def _find_emails(text: str) -> Iterator[re.Match]:
    """Yield leftmost matches in linear time. A match starts mid-word only where the last ended."""
    end = 0
    while match := _EMAIL.match(text, end) or _EMAIL_FROM_WORD_START.search(text, end):
        yield match
        end = match.end()


def generate_candidates(text: str) -> Iterator[Candidate]:
    """Yield the candidates of every PII kind. Candidates of different kinds may overlap."""
    for name, kind in KINDS.items():
        if re.search(kind.sign, text):
            for match in re.finditer(kind.proposal, text):
                yield build_candidate(text, name, *match.span())


def build_candidate(text: str, kind: str, start: int, end: int) -> Candidate:
    """Build a candidate from `text[start:end]` and its lowercased context."""
    before = text[max(0, start - _CONTEXT_CHARS) : start]
    after = text[end : end + _CONTEXT_CHARS]
    return Candidate(kind, start, end, text[start:end], before.lower(), after.lower())


def _label_by_format(candidate: Candidate) -> int:
    return YES if re.fullmatch(KINDS[candidate.kind].usual, candidate.value) else NO


def _label_by_validity(candidate: Candidate) -> int:
    if is_valid := KINDS[candidate.kind].is_valid:
        return YES if is_valid(candidate.value) else NO
    return ABSTAIN


def _label_by_placeholder(candidate: Candidate) -> int:
    digits = _digits(candidate.value)
    words = candidate.value.split()
    is_dummy_number = len(digits) >= 7 and (
        len(set(digits)) == 1 or digits in "01234567890123456789"
    )
    return NO if is_dummy_number or len(words) > 1 == len(set(words)) else ABSTAIN


def _label_by_gazetteer(candidate: Candidate) -> int:
    pattern = KINDS[candidate.kind].listed
    return YES if pattern and re.search(pattern, candidate.value.lower()) else ABSTAIN


def _label_by_allowlist(candidate: Candidate) -> int:
    pattern = KINDS[candidate.kind].harmless
    return NO if pattern and re.search(pattern, candidate.value.lower()) else ABSTAIN


def _label_by_pii_cue(candidate: Candidate) -> int:
    context = f"{candidate.before}{candidate.value.split()[0].lower()}"
    return (
        YES if re.search(rf"\b(?:{KINDS[candidate.kind].cues})\b", context) else ABSTAIN
    )


def _label_by_non_pii_cue(candidate: Candidate) -> int:
    pattern = rf"\b(?:{_NON_PII_CUES})(?: (?:id|is|no|number))*\W*$"
    return NO if re.search(pattern, candidate.before) else ABSTAIN


def _label_by_quantity(candidate: Candidate) -> int:
    is_price = candidate.before.rstrip().endswith(("$", "€", "£"))
    return (
        NO if is_price or re.match(rf" ?(?:{_UNITS})\b", candidate.after) else ABSTAIN
    )


LABELERS: dict[str, Callable[[Candidate], int]] = {
    "regex_usual_form": _label_by_format,
    "regex_valid_number": _label_by_validity,
    "regex_filler": _label_by_placeholder,
    "gazetteer_listed": _label_by_gazetteer,
    "gazetteer_harmless": _label_by_allowlist,
    "context_announced": _label_by_pii_cue,
    "context_other_thing": _label_by_non_pii_cue,
    "context_quantity": _label_by_quantity,
}
