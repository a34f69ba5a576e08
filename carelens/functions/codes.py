"""Code catalogues of the observatory: activity codes, staff bands, care types and enumerations."""

from __future__ import annotations

# Directory activity codes of nurseries (private, public).
NURSERY_CODES = ("624411", "624412")

# The six "support" codes: nurseries, care homes for the elderly, day centres (private and public each).
SUPPORT_CODES = ("624411", "624412", "623311", "623312", "624121", "624122")

# All fourteen care codes: the six support codes followed by the other residential and community services.
CARE_CODES = SUPPORT_CODES + (
    "623111", "623112", "623211", "623212", "623991", "623992", "624211", "624212",
)

# Elder-care sites counted against the population aged 60 and over.
ELDER_CODES = ("623311", "623312", "624121", "624122")

# Public nurseries.
PUBLIC_NURSERY_CODES = ("624412",)

# Establishment type by the first five digits of a care code (each pair differs in its last digit).
CARE_TYPE_BY_PREFIX = {
    "62441": "Guardería",
    "62331": "Residencia / asilo",
    "62412": "Centro de día",
    "62311": "Residencia con enfermería",
    "62321": "Residencia discapacidad intelectual",
    "62399": "Orfanato / residencia asistencial",
    "62421": "Comedor comunitario",
}

# Staff-size bands of the directory, in their natural order.
STAFF_BANDS = (
    "0 a 5 personas",
    "6 a 10 personas",
    "11 a 30 personas",
    "31 a 50 personas",
    "51 a 100 personas",
    "101 a 250 personas",
    "251 y más personas",
)

# Census level markers (NOM_LOC) and the level names they map to.
CENSUS_LEVELS = {
    "Total de la entidad": "entidad",
    "Total del municipio": "municipio",
    "Total de la localidad urbana": "localidad",
    "Total AGEB urbana": "ageb",
}

# Marketplace enumerations.
CARE_KINDS = ("acompanamiento", "apoyo_hogar", "comidas", "traslados", "cuidado_nocturno")
REQUEST_STATES = ("abierta", "cerrada", "cancelada")
LINK_STATES = ("pendiente", "aceptada", "rechazada")
DECISIONS = ("me_interesa", "pasar")
FEEDBACK_KINDS = ("checkin", "rating")
CHECKIN_KINDS = ("todo_bien", "problema")

# Time-use survey activity columns (weekly hours): market work, domestic work, care of household
# members, care of children 0-14, care of people 60+.
TIME_USE_ACTIVITIES = ("activ_merc", "trab_no_rem_hog", "trab_no_rem_cuid_hog", "cuid_0a14", "cuid_60ymas")

# Labels of the survey's codes for sex and activity status.
SEX_NAMES = {"1": "Hombres", "2": "Mujeres"}
ACTIVITY_STATUS = {
    "1": "Ocupada", "2": "Desocupada", "3": "Jubilada o pensionada", "4": "Estudiante",
    "5": "Dedicada al hogar o al cuidado", "6": "Otra situación",
}

# Schooling-level base years by survey level code; grade years are added on top.
SCHOOLING_BASE_YEARS = {
    "00": 0, "01": 0, "02": 0, "03": 6, "04": 9, "05": 9, "06": 9,
    "07": 12, "08": 12, "09": 16, "10": 16, "11": 18,
}
SCHOOLING_CAP = 22

# Right-closed age bands of the time-use analysis: (11, 17] .. (59, 120].
AGE_BAND_EDGES = (11, 17, 29, 44, 59, 120)
AGE_BAND_LABELS = ("12-17", "18-29", "30-44", "45-59", "60+")
