"""Candidate patterns and labelers for each kind of personal data (PII).

Patterns use Java regex syntax. Lookarounds and possessive quantifiers keep matching linear in the
text length, even on very long runs of letters or digits.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from basketbook.functions.columns import coalesce_false
from basketbook.llm.expressions import bind

Labeler = Callable[[Column], Column]

# Common given names and family names in English, German, French and Spanish.
_GIVEN_NAMES = """
    alice ana andreas anna antonio barbara carlos carmen charles claire daniel david elizabeth
    emily emma francisco hans isabel james jane jean jennifer jessica john josé joseph juan julia
    karen klaus laura linda lucía luis manuel maria maría marie mary michael michel monika
    nathalie patricia paul peter philippe pierre richard robert sabine sarah sophie stefan susan
    thomas ursula william wolfgang""".split()
_FAMILY_NAMES = """
    anderson becker bernard brown davis doe dubois dupont durand fernández fischer garcia garcía
    gonzález hoffmann jackson johnson jones lee lefebvre leroy lópez martin martínez meyer miller
    moore moreau müller pérez petit rodríguez sánchez schmidt schneider schulz smith taylor
    thompson wagner weber williams wilson""".split()
# Words that are capitalised in titles, places and company names but are not part of person names.
_NAME_STOPWORDS = """
    a an and avenue city company das de der die el general in inc la le les license los new of
    public road street the this university version""".split()


@dataclass(frozen=True)
class PersonalDataKind:
    """Detection rules for one kind of PII.

    `pattern` extracts candidates from texts that match the cheaper `trigger` prefilter. Each
    labeler votes 1 (PII), -1 (not PII) or 0 (abstain): `form` checks the candidate's format and
    check digits, `gazetteer` checks lists of known values, and the context labeler looks for
    `cues` or `counter_cues` just before the candidate. For a `certain` kind, the `form` vote
    alone determines the result.
    """

    name: str
    pattern: str
    trigger: str
    form: Labeler
    gazetteer: Labeler
    cues: str
    counter_cues: str
    certain: bool = False


def vote(positive: Column, negative: Column | None = None) -> Column:
    """Return 1 if `positive` is true, else -1 if `negative` is true, else 0 (abstain)."""
    return F.when(positive, 1).otherwise(
        0 if negative is None else F.when(negative, -1).otherwise(0)
    )


def _predicate_labeler(predicate: Callable[[Column], Column]) -> Labeler:
    return lambda found: vote(predicate(found), F.lit(True))


def _regex_labeler(positive: str, negative: str | None = None) -> Labeler:
    return lambda found: vote(
        found.rlike(positive), None if negative is None else found.rlike(negative)
    )


def _extract_digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]+", "")


def _has_valid_octets(found: Column) -> Column:
    return F.forall(
        F.split(found, r"\."),
        lambda octet: coalesce_false(octet.try_cast("int") <= 255),
    )


def _is_valid_card_number(found: Column) -> Column:
    def passes_luhn_check(digits: Column) -> Column:
        reversed_digits = F.split(F.reverse(digits), "").cast("array<int>")
        doubled = F.transform(reversed_digits, lambda digit, i: digit * (1 + i % 2))
        total = F.aggregate(
            doubled, F.lit(0), lambda acc, x: acc + x - F.when(x > 9, 9).otherwise(0)
        )
        return F.when(F.length(digits).between(12, 19), total % 10 == 0).otherwise(
            False
        )

    return bind(_extract_digits(found), passes_luhn_check)


def _has_valid_iban_checksum(found: Column) -> Column:
    rotated = F.regexp_replace(F.replace(found, F.lit(" ")), "^(.{4})(.*)$", "$2$1")

    def update_remainder(remainder: Column, char: Column) -> Column:
        return F.concat(remainder.cast("string"), F.conv(char, 36, 10)).cast("int") % 97

    return F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1


def _vote_on_name(found: Column) -> Column:
    first, last = (F.substring_index(F.lower(found), " ", side) for side in (1, -1))
    return vote(
        first.isin(_GIVEN_NAMES),
        first.isin(_NAME_STOPWORDS) | last.isin(_NAME_STOPWORDS),
    )


_DIGIT = "[0-9]"
_LEFT_BOUNDARY = r"(?<![\p{L}0-9_.+/-])"
_HIGH_ENTROPY_PATTERN = r"^[0-9a-f]{32,}+$|^(?=.*[A-Z])[\w-]{0,12}[A-Za-z0-9]{20}"
_NON_PII_ID_KEYWORDS = (
    "order|invoice|isbn|serial|tracking|ticket|part|sku|reference|version|build"
)

KINDS = (
    PersonalDataKind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
        lambda found: F.lit(1),
        _regex_labeler(
            r"(?i)\.(com|org|net|edu|gov|io|uk|de|fr|es)$",
            r"(?i)\.(png|jpe?g|svg|[0-9]+)$",
        ),
        "e-?mail|contact|write|from|to|courriel|correo",
        "git|ssh|scp|npm|install",
        certain=True,
    ),
    PersonalDataKind(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        _DIGIT,
        _predicate_labeler(_has_valid_octets),
        lambda found: F.when(found.rlike(r"^(0|127|255)\."), -1).otherwise(0),
        "ip|address|host|client|login",
        "version|release|section|chapter",
        certain=True,
    ),
    PersonalDataKind(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        _DIGIT,
        _predicate_labeler(_is_valid_card_number),
        lambda found: vote(
            _extract_digits(found).rlike("^(?=.{15,16}$)(4|5[1-5]|3[47]|6011)")
        ),
        "card|visa|mastercard|amex|credit|karte|carte|tarjeta",
        _NON_PII_ID_KEYWORDS,
        certain=True,
    ),
    PersonalDataKind(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        _DIGIT,
        _predicate_labeler(
            lambda found: F.length(_extract_digits(found)).between(9, 15)
        ),
        _regex_labeler(r"^\+(1|7|33|34|39|44|49|52|55|61|81|86|91)"),
        "phone|tel|call|mobile|fax|telefon|téléphone|teléfono",
        _NON_PII_ID_KEYWORDS,
        certain=True,
    ),
    PersonalDataKind(
        "spelled_email",
        r"(?i)(?<![\w.+-])[\w.+-]++(?: ?[\[(]at[\])] ?| at )"
        r"[\w-]++(?:(?: ?[\[(]dot[\])] ?| dot |\.)[\w-]++)++",
        r"[\[(](?i:at|dot)[\])]| dot ",
        _regex_labeler(r"(?i)[\[(]at[\])]|\bdot\b"),
        _regex_labeler(r"(?i)\W(com|org|net|edu|gov|io|uk|de|fr|es)$"),
        "e-?mail|contact|write|courriel|correo",
        "visit|website|hosted",
    ),
    PersonalDataKind(
        "local_phone",
        r"(?=[(0-9])(?<![0-9] )"
        + _LEFT_BOUNDARY
        + r"(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ ./-])[0-9]{3,4}[ .-]?[0-9]{3,4}(?![ .-]?[0-9])",
        _DIGIT,
        _regex_labeler(r"^(\([0-9]+\)|[0-9]{3}([.-])[0-9]{3}\2[0-9]{4}$)"),
        _regex_labeler(r"^\(?(0[1-9]|[2-9][0-8][0-9]\b)"),
        "phone|tel|call|mobile|fax|telefon|téléphone|teléfono",
        _NON_PII_ID_KEYWORDS,
    ),
    PersonalDataKind(
        "national_id",
        r"(?=[0-9])" + _LEFT_BOUNDARY + r"[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        _DIGIT,
        _predicate_labeler(lambda found: ~found.rlike("-00-|-0000$")),
        _predicate_labeler(lambda found: ~found.rlike("^(000|666|9)")),
        "ssn|social security|taxpayer|tax id",
        _NON_PII_ID_KEYWORDS,
    ),
    PersonalDataKind(
        "iban",
        r"[A-Z](?<![A-Za-z0-9].)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        _DIGIT,
        _predicate_labeler(_has_valid_iban_checksum),
        _regex_labeler("^(AT|BE|CH|DE|DK|ES|FI|FR|GB|IE|IT|NL|NO|PL|PT|SE)"),
        "iban|account|konto|compte|cuenta",
        _NON_PII_ID_KEYWORDS,
    ),
    PersonalDataKind(
        "credential",
        r"(?<![\w-])(?=[\w-]{20})(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[\w-]++",
        _DIGIT,
        _regex_labeler(_HIGH_ENTROPY_PATTERN, r"([_-][a-z]{3,}+){2}"),
        _regex_labeler("^(AKIA|AIza|gh[opsu]_|github_pat_|sk[_-]|xox[abp]-)"),
        "token|secret|key|password|passwort|bearer|api_?key",
        "commit|sha-?[0-9]*|md5|hash|checksum|digest",
    ),
    PersonalDataKind(
        "name",
        r"(?=\p{Lu})(?<![\p{L}0-9])(?!(?:Mrs?|Ms|Dr|Prof|Dear|Herr|Frau) )"
        r"\p{Lu}\p{Ll}++ \p{Lu}\p{Ll}++(?![\p{L}0-9])",
        r"\p{Ll} \p{Lu}",
        _regex_labeler(
            rf"(?iu) ({'|'.join(_FAMILY_NAMES)}|\p{{L}}{{3,}}(sson|mann|ski|ova))$"
        ),
        _vote_on_name,
        r"(mr|mrs|ms|dr|prof|dear|herr|frau|madame|monsieur|señora?|name|name is)(?=\W*$)",
        r"(lake|mount|hotel|saint)(?=\W*$)",
    ),
    PersonalDataKind(
        "address",
        r"[1-9](?<![\p{L}0-9.].)[0-9]{0,4}(?: \p{Lu}\p{Ll}++){2,4}+",
        _DIGIT,
        _regex_labeler(" (Street|St|Avenue|Ave|Road|Rd|Lane|Drive|Boulevard|Court)$"),
        _regex_labeler(
            "(?i) (main|high|park|oak|maple|elm|church|station|mill|street|avenue|road) ?"
        ),
        "address|lives|living|resides|ship|deliver",
        "chapter|section|page|top",
    ),
)
