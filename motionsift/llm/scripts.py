"""Alphabets and gender-specific naming rules for the writing systems used in surrogate generation."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class NameProfile:
    """Common given names for one gender, and that gender's suffixes for synthetic given and family names."""

    given: str
    given_ending: str
    family_ending: str


@dataclass(frozen=True)
class Script:
    """A writing system. ``feminine`` is a regex for lowercase female family names, in languages that inflect them."""

    name: str
    vowels: str
    consonants: str
    feminine: str
    female: NameProfile
    male: NameProfile


SCRIPTS = (
    Script(
        "Latin",
        "aeiou",
        "bcdfghklmnprstvz",
        "(ov[aá]|ska|cka|dóttir)$",
        NameProfile(
            "alice amelia ana anna barbara camille carmen charlotte chloé claire claudia elena elizabeth emily emma "
            "fatima hannah helen isabel isabelle jane jennifer jessica julia karen katharina laura linda lisa lucía "
            "margaret maria maría marie mary monika nathalie olivia patricia priya sabine sarah sofia sophie susan",
            "ina",
            "ova",
        ),
        NameProfile(
            "ahmed alejandro andreas andrew antonio carlos charles christopher daniel david diego françois george hans "
            "henry jacques james javier john josé joseph juan jürgen klaus luis lukas manuel matthew michael miguel "
            "mohammed nicolas oliver pablo paul pedro peter philippe pierre richard robert stefan thomas william",
            "io",
            "son",
        ),
    ),
    Script(
        "Cyrillic",
        "аеиоу",
        "бвгдзклмнпрст",
        "(ва|на|ая)$",
        NameProfile(
            "анастасия анна дарья екатерина елена ирина мария наталья ольга светлана татьяна юлия",
            "ина",
            "ова",
        ),
        NameProfile(
            "александр алексей андрей владимир дмитрий иван максим михаил николай павел пётр сергей",
            "ий",
            "ов",
        ),
    ),
    Script(
        "Greek",
        "αειου",
        "βγδθκλμνπρτφ",
        "[^ςσ]$",
        NameProfile(
            "αγγελική αικατερίνη άννα βασιλική γεωργία δήμητρα ειρήνη ελένη μαρία σοφία",
            "ία",
            "ίδου",
        ),
        NameProfile(
            "αλέξανδρος βασίλης γεώργιος γιάννης γιώργος δημήτρης κωνσταντίνος νίκος παναγιώτης",
            "ος",
            "ίδης",
        ),
    ),
)

# Common letters of caseless scripts. Names in these scripts are not detected, but addresses may contain their letters.
CASELESS_LETTERS = {
    "Arabic": "ابتجحدرسعفقكلمنهوي",
    "Devanagari": "कगचजतदनपबमयरलवसह",
    "Han": "伟俊军刚勇华国平强文明杰林海涛玉红英超静",
    "Hangul": "가나다라마바사아자차카타파하",
    "Hebrew": "אבגדהוזחטילסעקרשת",
    "Hiragana": "あいうえおかきくけこさしすせそ",
    "Katakana": "アイウエオカキクケコサシスセソ",
    "Thai": "กขคงจชดตทนบปพมยรลวส",
}

# Honorifics that indicate a name follows.
FEMALE_TITLES = (
    "Frau",
    "Madame",
    "Miss",
    "Mlle",
    "Mme",
    "Mrs",
    "Ms",
    "Señora",
    "Sra",
    "Κυρία",
    "Госпожа",
)
MALE_TITLES = ("Herr", "Monsieur", "Mr", "Señor", "Sr", "Κύριος", "Господин")
TITLES = ("Dr", "Prof", *FEMALE_TITLES, *MALE_TITLES)
