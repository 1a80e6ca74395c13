"""Word lists for detecting person and street names and generating their surrogates."""

from __future__ import annotations

from typing import NamedTuple

FEMALE, MALE = "female", "male"

# Common given names that are rarely ordinary words, in Latin, Cyrillic and Greek script.
GIVEN_NAMES = {
    FEMALE: """Alice Amanda Anna Barbara Camille Carmen Catherine Charlotte Claudia Elizabeth Emily
        Emma Fatima Hannah Helen Isabel Jane Jennifer Jessica Julia Karen Laura Linda Lisa Lucía
        Margaret Maria María Marie Mary Monika Nathalie Olivia Patricia Priya Sabine Sarah Sophie
        Susan Ursula Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Αικατερίνη
        Βασιλική Ελένη Μαρία Σοφία""".split(),
    MALE: """Ahmed Andreas Andrew Antonio Carlos Charles Christopher Daniel David François George
        Hans Jacques James Javier John José Joseph Juan Jürgen Klaus Manuel Matthew Michael Miguel
        Mohammed Nicolas Paul Peter Philippe Pierre Rahul Richard Robert Stefan Steven Thomas
        William Wolfgang Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Сергей
        Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος""".split(),
}

# Honorifics, keyed by the gender they imply.
TITLES = {
    FEMALE: "Mrs Ms Madame Mme Mlle Señora Sra Srta".split(),
    MALE: "Mr Herr Herrn Monsieur Señor".split(),
    None: "Dr Prof".split(),
}


class NamePool(NamedTuple):
    """Surrogate name components for one script. Each field is a space-separated list."""

    female: str
    male: str
    syllables: str
    female_endings: str
    male_endings: str


# Less common given names and synthetic surname components. Other scripts fall back to Latin.
NAME_POOLS = {
    "Cyrillic": NamePool(
        "алина варвара галина дарья жанна зоя кира лариса нина полина раиса ульяна",
        "аркадий борис вадим глеб денис егор захар леонид олег руслан тимур фёдор",
        "бел вол гор даш жур зим кар лес мир нев пол руд сел тих хол шум",
        "ова ева ина",
        "ов ев ин",
    ),
    "Greek": NamePool(
        "αγγελική αθηνά δάφνη ειρήνη ευγενία ζωή θάλεια ιουλία μυρτώ ουρανία φωτεινή χλόη",
        "ανδρέας άρης ηλίας θάνος κοσμάς λουκάς μάρκος ορέστης παύλος πέτρος σπύρος φώτης",
        "βαρ γαλ δημ ζαχ θεο καλ λαμ μαν νικ παπ ρουσ σαρ τασ φιλ χατζ ψαρ",
        "άκη ίδου οπούλου",
        "άκης ίδης όπουλος",
    ),
    "Latin": NamePool(
        "adele beatrice celia delia edith flora greta hilda irene judith leona miriam nadia rosa",
        "albert bruno conrad damian edgar felix gustav hugo ivo jasper lionel milo oscar rupert",
        "bar bel cor dal fen gar hal kel lan mor nor pel ran sel tor wen",
        "by den ford ley man son ton wick",
        "by den ford ley man son ton wick",
    ),
}

# Feminine surname suffixes in Russian and Greek.
FEMALE_SURNAME_SUFFIX = "(?:ва|на|ая|[αάηή]|ο[υύ])$"

# Street types: English ones follow the name, German ones are attached as a suffix, and
# French and Spanish ones precede it, often with particles.
ENGLISH_STREETS = (
    "Street St Road Rd Avenue Ave Boulevard Blvd Lane Drive Terrace".split()
)
GERMAN_STREETS = "straße strasse gasse allee platz weg".split()
FRENCH_STREETS = "rue avenue boulevard chemin impasse quai".split()
SPANISH_STREETS = "Calle Avenida Paseo Plaza".split()
STREET_PARTICLES = "de del des du la las los".split()
