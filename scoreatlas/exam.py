"""Column names of the exam microdata. Operators use them as defaults."""

CANDIDATE_ID = "nu_inscricao"
CITY = "co_municipio_residencia"
STATE = "sg_uf_residencia"
SCHOOL = "co_escola"
AGE = "nu_idade"
SEX = "tp_sexo"
SCHOOL_TYPE = "tp_escola"
INCOME = "tp_renda"
TRAINEE = "in_treineiro"

# Attendance at the four tests: sciences, humanities, languages and maths.
ATTENDANCE = ("tp_presenca_cn", "tp_presenca_ch", "tp_presenca_lc", "tp_presenca_mt")
ABSENT, PRESENT, EXPELLED = 0, 1, 2

# Humanities, sciences, languages, maths and the essay, in the order they are summed for the composite score.
SUBJECTS = ("ch", "cn", "lc", "mt", "redacao")
SCORES = tuple(f"nu_nota_{subject}" for subject in SUBJECTS)

HEAD_COUNT = "head_count"
COMPOSITE_SCORE = "nota_med"

ANALYSIS_COLUMNS = (TRAINEE, *ATTENDANCE, CITY, STATE, *SCORES)

# Every column of a candidate record, in file order.
RECORD_COLUMNS = (
    CANDIDATE_ID,
    "nu_ano",
    CITY,
    "no_municipio_residencia",
    STATE,
    AGE,
    SEX,
    SCHOOL_TYPE,
    SCHOOL,
    INCOME,
    TRAINEE,
    *ATTENDANCE,
    "nu_nota_cn",
    "nu_nota_ch",
    "nu_nota_lc",
    "nu_nota_mt",
    "nu_nota_redacao",
    "tx_respostas_mt",
    "tx_observacao",
)
