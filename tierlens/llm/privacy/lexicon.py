"""Names, titles and alphabets used for PII detection and surrogate generation."""

# Common given names by script and gender.
GIVEN_NAMES = {
    ("Latin", "female"): (
        "Alice Anna Camille Carmen Claire Elena Elizabeth Emily Emma Hannah Isabel Jane Jennifer Julia "
        "Laura Linda Lucía Maria Marie María Mary Olivia Patricia Sarah Sophie Susan "
        "Aisha Amanda Amina Amy Ana Angela Anita Anne Ashley Barbara Catherine Chiara Chloe Deborah Diana Eva "
        "Fatima Francesca Giulia Helen Ingrid Jessica Karen Katarzyna Kate Leila Lisa Margaret Marta Mei Melissa "
        "Michelle Monica Nancy Natalia Nicole Olga Priya Rachel Rebecca Rosa Sandra Sara Sofia Stephanie Sunita Yuki"
    ).split(),
    ("Latin", "male"): (
        "Carlos Charles Daniel David Felix Hans Jacques James Javier John Joseph José Juan Klaus Louis "
        "Lukas Michael Miguel Oliver Paul Peter Pierre Richard Robert Thomas William "
        "Abdul Adam Ahmed Alexander Ali Amit Andrew Anthony Antonio Benjamin Brian Christopher Diego Edward Eric "
        "Francisco George Giovanni Hassan Henry Hiroshi Ibrahim Ivan Jacob Jason Jean Jonathan Jorge Kenji Kevin "
        "Lars Luis Manuel Marco Matthew Mohamed Mohammed Muhammad Omar Patrick Pedro Piotr Rahul Ryan Samuel Steven"
    ).split(),
    (
        "Cyrillic",
        "female",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия".split(),
    (
        "Cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей".split(),
    ("Greek", "female"): "Αγγελική Βασιλική Δήμητρα Ελένη Κατερίνα Μαρία Σοφία".split(),
    ("Greek", "male"): "Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Χρήστος".split(),
}

# Honorifics by the gender they imply.
TITLES = {
    "female": "Frau Madame Miss Mme Mrs Ms Señora Sra Κυρία Госпожа".split(),
    "male": "Herr Monsieur Mr Señor Sr Κύριος Господин".split(),
    "any": "Dr Prof".split(),
}

# Common surnames, and suffixes that identify many others.
SURNAMES = (
    "Adams Ahmed Ali Bernard Chen Clark Cohen Davies Davis Dubois Evans Fischer Garcia García Gupta Harris Huang "
    "Hussain Jones Khan Kim Kumar Lee Lewis Li Liu Martin Meyer Miller Moore Murphy Müller Nguyen Patel Pereira "
    "Roberts Rossi Santos Sato Schmidt Schneider Sharma Silva Singh Smith Suzuki Tanaka Taylor Wang Williams Zhang"
).split()
SURNAME_SUFFIXES = (
    "berg enko escu ez mann moto opoulos ov ova sen ska ski son stein vich wicz".split()
)

# The most common Chinese surnames, and the honorifics that follow a name.
HAN_SURNAMES = "王李张刘陈杨黄赵吴周徐孙马朱胡郭何林罗郑張劉陳楊黃趙吳孫"
HAN_TITLES = "先生 女士 小姐 教授 医生".split()

# Lowercase particles that occur within surnames.
PARTICLES = "al bin da de del della den der di dos du el la le ten van von zu".split()

# Context cues that directly precede or follow a person's name.
CUES_BEFORE = (
    "according to,author:,colleague,contact,dear,friend,interviewed,met,name is,name:,patient,regards,"
    "signed by,sincerely,spoke to,spoke with,told,written by"
).split(",")
CUES_AFTER = "asked,died,explained,replied,said,says,told,was born,wrote".split(",")

# Capitalised words excluded from names, although they may appear next to one or resemble one.
NAME_STOPWORDS = (
    "After An And Ask At Before But By Call Contact Dear For From Hello Hi If In Later Meet My On Our Patient "
    "Please So Thanks That The Then This To Today When While With Yesterday "
    "Airport Bank Bay Center Centre City College Committee Company Corp Council County Court Department East Fort "
    "Foundation Group Hospital Hotel House Inc Institute Island Lake License Ltd Ministry Mount Museum National New "
    "North Office Police River Saint San Santa School South State States Times United University West "
    "Lesson Person Poison Prison Reason Season Comparison"
).split()

# Street types by position: after the street name, before it, or joined to it as a suffix.
STREET_WORDS = {
    "after": "Avenue Ave Boulevard Blvd Lane Road Rd Street St".split(),
    "before": "Avenida Calle Paseo Rue avenue boulevard chemin rue".split(),
    "joined": "allee gasse strasse straße".split(),
}

# Country codes by IBAN length.
IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI NL",
    20: "AT EE LT LU",
    21: "CH HR LV",
    22: "BG DE GB IE",
    24: "CZ ES RO SE SK",
    25: "PT",
    27: "FR GR IT",
    28: "HU PL",
}

# A surrogate surname is a stem plus a suffix. Each style is (regex for the original surname, stems, suffixes).
_CYRILLIC_STEMS = "Берёз Ветр Гром Дуб Звон Клён Луг Мост Озер Снег Холм Ястреб".split()
_GREEK_STEMS = "Αλεξ Ανδρε Βασιλ Γεωργ Θεοδωρ Μιχαλ Νικολ Πετρ".split()
_LATIN_STEMS = "Alder Ash Birch Brook Cald Dun Elm Fair Glen Hart Kings Lang North Oak Red Stan West".split()
SURNAME_STYLES = [
    (r"^\p{IsCyrillic}.*[ая]$", _CYRILLIC_STEMS, "ина кина ова овская цова".split()),
    (r"^\p{IsCyrillic}", _CYRILLIC_STEMS, "ин кин ов овский цов".split()),
    (r"^\p{IsGreek}.*ς$", _GREEK_STEMS, "άκης άτος ίδης όπουλος".split()),
    (r"^\p{IsGreek}", _GREEK_STEMS, "άκη άτου ίδου οπούλου".split()),
    (
        "",
        _LATIN_STEMS,
        "berg bury by croft dale field ford ham ley more ton well wick wood worth".split(),
    ),
]

# Consonants, vowels and per-gender suffixes for generating names once the name lists are exhausted.
NAME_PHONEMES = {
    "Cyrillic": ("бвгдзклмнпрст", "аеиоу", {"female": "на", "male": "н"}),
    "Greek": ("βγδζθκλμνπρστ", "αειο", {"female": "να", "male": "νος"}),
    "Latin": ("bdfgjklmnprstvz", "aeiou", {"female": "na", "male": "no"}),
}

# (regex, replacement alphabet) pairs. A character is replaced using the first pair that it matches.
ALPHABETS = [
    (r"\p{N}", "0123456789"),
    ("[aeiouàáâäèéêëìíîïòóôöùúûü]", "aeiou"),
    (r"\p{IsLatin}", "bcdfghjklmnpqrstvwxz"),
    ("[аеёиоуыэюя]", "аеиоуя"),
    (r"\p{IsCyrillic}", "бвгдзклмнпрстфх"),
    ("[αάεέηήιίοόυύωώ]", "αεηιου"),
    (r"\p{IsGreek}", "βγδζθκλμνπρτφχ"),
    (r"\p{IsHebrew}", "אבגדהוזחטילמנסעקרשת"),
    (r"\p{IsArabic}", "ابتجحدرسصطعفقكلمنهوي"),
    (r"\p{IsDevanagari}", "कगचजतदनपबमयरलवसह"),
    (r"\p{IsHangul}", "가나다라마바사아자차카타파하"),
    (r"\p{IsHiragana}", "あかさたなはまやらわ"),
    (r"\p{IsKatakana}", "アカサタナハマヤラワ"),
    (r"\p{IsHan}", "山川林田明华文安平春海天"),
    (r"\p{L}", "abcdefghijklmnopqrstuvwxyz"),
]
