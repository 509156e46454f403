"""Word lists for detecting personal names and generating their surrogates."""

FEMALE = "female_name"
MALE = "male_name"
UNGENDERED = "given_name"
SURNAME = "surname"

# Honorifics, keyed by the kind of given name that follows them.
TITLES = {
    FEMALE: "Mrs Ms Miss Madame Mme Mlle Frau Señora Sra Srta Госпожа Κυρία".split(),
    MALE: "Mr Sir Monsieur Herr Señor Sr Господин Κύριος".split(),
    UNGENDERED: "Dr Prof Mx".split(),
}

# Common given names, keyed by script and typical gender.
GIVEN_NAMES = {
    "Latin": {
        FEMALE: """Alice Anna Barbara Carmen Catherine Claire Claudia Elena Elizabeth Emily Emma Fatima Hannah Helen
            Ingrid Isabel Jane Jennifer Jessica Julia Karen Laura Linda Lucía Margaret Maria María Marie Mary Monika
            Nathalie Olivia Patricia Priya Sabine Sarah Sofia Sophie Susan Ursula""".split(),
        MALE: """Ahmed Andreas Andrew Antonio Carlos Charles Christopher Daniel David Diego François George Hans
            Henri Jacques James Javier John José Joseph Juan Klaus Luis Manuel Matthew Michael Miguel Mohammed
            Nicolas Pablo Paul Peter Pierre Rahul Richard Robert Stefan Thomas William Wolfgang""".split(),
        UNGENDERED: "Alex Camille Casey Dominique Jamie Morgan Riley Robin Sam Taylor".split(),
    },
    "Cyrillic": {
        FEMALE: "Анна Дарья Екатерина Елена Ирина Людмила Мария Наталья Ольга Светлана Татьяна Юлия".split(),
        MALE: "Александр Алексей Андрей Борис Владимир Дмитрий Иван Михаил Николай Павел Сергей Юрий".split(),
        UNGENDERED: "Валя Женя Саша Шура".split(),
    },
    "Greek": {
        FEMALE: "Αγγελική Βασιλική Δήμητρα Ελένη Ιωάννα Κατερίνα Μαρία Σοφία".split(),
        MALE: "Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Παναγιώτης Χρήστος".split(),
        UNGENDERED: "Άλεξ Κρις".split(),
    },
}

# Synthetic surnames consist of these syllables plus a suffix, which is gendered in some scripts.
SURNAME_SYLLABLES = {
    "Latin": "bar bel cor dal fen gar hal kel lan mar nor pel ros sel tor val wen win".split(),
    "Cyrillic": "бар бел вол гор дан зар кал лар мар нар пол рад сол тар фед".split(),
    "Greek": "βαλ γαλ δαμ ζαφ καρ λαμ μαν νικ παλ ρον σαρ ταν φωτ".split(),
}
SURNAME_ENDINGS = {
    "Latin": {
        FEMALE: "son ton man ley er ez".split(),
        MALE: "son ton man ley er ez".split(),
    },
    "Cyrillic": {FEMALE: "ова ева ина".split(), MALE: "ов ев ин".split()},
    "Greek": {FEMALE: "οπούλου άκη ίδου".split(), MALE: "όπουλος άκης ίδης".split()},
}
FEMININE_SURNAME_PATTERN = r"[ая]$|[\p{IsGreek}&&[^ς]]$"

# (first code point, length) of a range of basic lowercase letters in each script.
LETTER_RANGES = {
    "Cyrillic": (0x0430, 32),
    "Greek": (0x03B1, 17),
    "Hebrew": (0x05D0, 27),
    "Arabic": (0x0627, 20),
    "Devanagari": (0x0915, 20),
    "Hiragana": (0x3042, 82),
    "Katakana": (0x30A2, 82),
    "Han": (0x4E00, 20000),
    "Hangul": (0xAC00, 11172),
}
