"""Word lists for detecting person names and inferring their gender."""

FEMALE, MALE = "female", "male"

# Common given names that are not also ordinary words, by script and gender.
GIVEN_NAMES = {
    (
        "Latin",
        FEMALE,
    ): """Alice Ana Anna Barbara Beatriz Camille Carmen Charlotte Claudia Elena
        Elizabeth Emily Emma Fatima Hannah Helen Isabel Jane Jennifer Jessica Julia Karen Laura
        Linda Lisa Lucia Margaret Maria Marie Mary Monika Nancy Olivia Patricia Priya Sarah Sofia
        Sophie Susan""".split(),
    (
        "Latin",
        MALE,
    ): """Ahmed Andrew Antonio Carlos Charles Daniel David Diego Edward François
        George Hans Henry Jacques James João John Jorge José Joseph Juan Jürgen Klaus Lucas Luis
        Matthew Michael Miguel Mohammed Paul Pedro Peter Pierre Rahul Richard Robert Stefan Thomas
        William""".split(),
    (
        "Cyrillic",
        FEMALE,
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Татьяна".split(),
    (
        "Cyrillic",
        MALE,
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Сергей".split(),
    ("Greek", FEMALE): "Αικατερίνη Βασιλική Ελένη Μαρία Σοφία".split(),
    ("Greek", MALE): "Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος".split(),
}

# Titles that precede a name, by implied gender; some may end in a period.
TITLES = {
    FEMALE: """Frau Madame Miss Mlle. Mme. MRS. Mrs. Ms. Senhora Señora Sra. Srta. Κυρία
        Госпожа""".split(),
    MALE: "Herr Monsieur MR. Mr. Senhor Señor Sir Sr. Κύριος Господин".split(),
    None: "Dr. Prof.".split(),
}

# Chinese, Japanese and Korean honorifics that follow a name.
HONORIFICS = {
    FEMALE: "女士 小姐 太太".split(),
    MALE: ["先生"],
    None: "博士 教授 老师 医生 さん 님 씨".split(),
}

# The most common Chinese and Korean surnames, one character each.
HAN_SURNAMES = (
    "王李张刘陈杨黄赵吴周徐孙马朱胡郭何林罗郑梁谢宋唐许韩冯邓曹彭張劉陳楊黃趙吳孫"
)
HANGUL_SURNAMES = "김이박최정강조윤장임한오서신권황안송"

# Phrases after which even a single capitalized word is treated as a name.
INTRODUCTIONS = [
    "my name is",
    "ich heiße",
    "je m'appelle",
    "me chamo",
    "me llamo",
    "меня зовут",
]

# Verbs whose subject is usually a person.
PERSON_CONTEXT_VERBS = (
    """asked died replied said says told writes wrote sagte schrieb déclare écrit dijo
    escribió disse escreveu сказал сказала""".split()
)

# Stop words that are never part of a name: common sentence starters and days of the week.
FUNCTION_WORDS = (
    """about after all also an and as ask at before but by call contact dear for from
    hello her hi his however if in is it later meet my now of on or our see so thanks that the their
    then this to today was we when where while with yesterday you your
    das der die ein eine und avec et le les une el las los una com os um uma
    monday tuesday wednesday thursday friday saturday sunday""".split()
)

# Common names that are also ordinary words.
AMBIGUOUS_NAMES = (
    """baker bill black brown bush cook day fox grace grant green hill hope hunt king
    long mark may price rose stone white will wood young""".split()
)

# Articles and prepositions that usually precede things and places rather than people.
NON_PERSON_PRECEDING_WORDS = "a an at in the das der die im la le les el em en".split()

# Words indicating that a name refers to a place, an organization or a work.
NON_PERSON_WORDS = """act agency association avenue bank city college commons company corporation council
    county court department east foundation group hotel inc inn institute island lake licence
    license ltd ltda ministry new north office party press republic river road san santa são school
    south street united university vila west""".split()

# Particles that appear within a name but are not identifying on their own.
PARTICLES = ["da", "de", "de la", "del", "di", "dos", "du", "van", "van der", "von"]
