"""Per-script reference data for detecting personal names and generating synthetic ones."""

from dataclasses import dataclass


@dataclass(frozen=True)
class ScriptNames:
    """Common given names in one script, and the components used to generate surnames.

    The replacement for a surname that matches the ``feminine`` regex uses one of
    ``feminine_endings``; all others use one of ``endings``. Lists are whitespace-separated.
    """

    name: str
    female_names: str
    male_names: str
    consonants: str
    vowels: str
    endings: str
    feminine: str
    feminine_endings: str


SCRIPTS = (
    ScriptNames(
        "Latin",
        female_names="""Alice Ana Anna Barbara Camille Carmen Claire Elena Elizabeth Emily Emma
            Hannah Isabel Jane Jennifer Julia Katharina Laura Linda Lucía Maria María Marie Mary
            Monika Olivia Patricia Sabine Sarah Sophie Susan Ursula""",
        male_names="""Andreas Antonio Carlos Charles Daniel David François Hans Jacques James Javier
            John José Joseph Juan Jürgen Klaus Louis Luis Manuel Michael Miguel Nicolas Paul Peter
            Pierre Richard Robert Stefan Thomas William Wolfgang""",
        consonants="bdfghklmnprstv",
        vowels="aeiou",
        endings="er son man ton ley ez ard ini",
        feminine="(ova|ová|eva|ska)$",
        feminine_endings="ova ska",
    ),
    ScriptNames(
        "Cyrillic",
        female_names="Анастасия Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна",
        male_names="Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей",
        consonants="бвгдзклмнпрст",
        vowels="аеиоу",
        endings="ов ев ин",
        feminine="[ая]$",
        feminine_endings="ова ева ина",
    ),
    ScriptNames(
        "Greek",
        female_names="Αγγελική Αικατερίνη Βασιλική Γεωργία Δήμητρα Ελένη Μαρία Σοφία",
        male_names="Βασίλειος Γεώργιος Γιάννης Δημήτρης Κωνσταντίνος Νίκος Παναγιώτης Χρήστος",
        consonants="βγδζθκλμνπρτφχ",
        vowels="αειο",
        endings="άκης ίδης όπουλος",
        feminine="[^ςσ]$",
        feminine_endings="άκη ίδου οπούλου",
    ),
)

# Honorifics that precede a name.
TITLES = "Mr Mrs Ms Miss Dr Prof Herr Frau Mme Mlle Monsieur Madame Sr Sra Señor Señora".split()
TITLES += "господин госпожа г-н г-жа κύριος κυρία".split()

# Particles that can prefix a surname.
SURNAME_PARTICLES = (
    "van der,van den,van,von der,von,de la,de,del,della,di,da,dos,du,bin".split(",")
)

# Given names grouped by script and gender. Names within a group are interchangeable.
GIVEN_NAME_CLASSES = [
    names.split()
    for script in SCRIPTS
    for names in (script.female_names, script.male_names)
]
GIVEN_NAMES = [name for names in GIVEN_NAME_CLASSES for name in names]
