"""Declared schemas and the indicator catalogue.

Everything that names a column or an indicator lives here, so the readers,
the aggregations and the selections agree on one spelling. Input columns are
ASCII (umlauts written ae, oe, ue); indicator names keep the umlauts the
dashboard shows.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)

# Population label used for the all-municipality total rows.
TOTAL_LABEL = "Alle"

# Case types: rows with positive expense are social-assistance cases, rows with
# zero or negative expense are collection-only cases.
SOCIAL_ASSISTANCE = "SHDossier"
COLLECTION_ONLY = "InkassoDossier"
CASE_TYPES = (SOCIAL_ASSISTANCE, COLLECTION_ONLY)

# The 34 components of the component table, in dashboard order, as
# (indicator name, input column). TotalAufwand and TotalErtrag are the two
# totals; the other 32 are the component columns of the extract.
COMPONENTS: tuple[tuple[str, str], ...] = (
    ("TotalAufwand", "N_Aufwand"),
    ("TotalGrundversorgung", "N_TotalGV"),
    ("Grundbedarf", "N_GB"),
    ("Wohnkosten", "N_Wohnkosten"),
    ("Gesundheitskosten", "N_Gesundheitskosten"),
    ("KKPrämien", "N_KKPraemien"),
    ("TotalSILZulagen", "N_TotalSILZulagen"),
    ("AHVMindestbeiträge", "N_AHVMindestbeitraege"),
    ("ÜbrigeSIL", "N_UebrigeSIL"),
    ("IZU", "N_IZU"),
    ("EFB", "N_EFB"),
    ("TotalPlatzierung", "N_TotalPlatz"),
    ("TotalPlatzMKESB", "N_TotalPlatzMKESB"),
    ("NkMassnahmeMitKESB", "N_NkMassnahmeMitKESB"),
    ("ÜberschussKESB", "N_UeberschussKESB"),
    ("TotalPlatzOKESB", "N_TotalPlatzOKESB"),
    ("MassnahmeOhneKESB", "N_MassnahmeOhneKESB"),
    ("SchulkostenOhneKESB", "N_SchulkostenOhneKESB"),
    ("NebenkostenOhneKESB", "N_NebenkostenOhneKESB"),
    ("Ambulante", "N_Ambulante"),
    ("TotalErtrag", "N_Ertrag"),
    ("Erwerbseinkommen", "N_Erwerbseinkommen"),
    ("TotalErsatzeinkommen", "N_TotalErsatzErt"),
    ("ALV", "N_ALV"),
    ("IV", "N_IV"),
    ("EinkommenSozVersicherung", "N_EinkommenSozVersicherung"),
    ("Familienzulagen", "N_Familienzulagen"),
    ("TotalPersönlEinkommen", "N_TotalPersErt"),
    ("Alimente", "N_Alimente"),
    ("PersRE", "N_PersRE"),
    ("ÜbrigeErträge", "N_UebrigeErtraege"),
    ("ErtragGesundheit", "N_ErtragGesundheit"),
    ("Heimatliche", "N_Heimatliche"),
    ("ElternVerwandte", "N_ElternVerwandte"),
)
COMPONENT_NAMES = tuple(name for name, _ in COMPONENTS)

# The 32 component columns of the extract, in the extract's order.
COMPONENT_COLUMNS = (
    "N_TotalGV", "N_GB", "N_Wohnkosten", "N_Gesundheitskosten", "N_KKPraemien",
    "N_TotalSILZulagen", "N_AHVMindestbeitraege", "N_UebrigeSIL", "N_IZU", "N_EFB",
    "N_TotalPlatz", "N_TotalPlatzMKESB", "N_NkMassnahmeMitKESB", "N_UeberschussKESB",
    "N_TotalPlatzOKESB", "N_MassnahmeOhneKESB", "N_SchulkostenOhneKESB",
    "N_NebenkostenOhneKESB", "N_Ambulante", "N_Erwerbseinkommen", "N_TotalErsatzErt",
    "N_ALV", "N_IV", "N_EinkommenSozVersicherung", "N_Familienzulagen", "N_TotalPersErt",
    "N_Alimente", "N_PersRE", "N_UebrigeErtraege", "N_ErtragGesundheit", "N_Heimatliche",
    "N_ElternVerwandte",
)

# All 35 money columns: expense, income, ordinary support expense, components.
MONEY_COLUMNS = ("N_Aufwand", "N_Ertrag", "N_TotalOU") + COMPONENT_COLUMNS

CASE_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("N_Jahr", T.IntegerType()),
        T.StructField("N_GemeindeNr", T.LongType()),
        T.StructField("N_DossierNr", T.LongType()),
        T.StructField("N_AzMonate", T.IntegerType()),
    ]
    + [T.StructField(c, MONEY) for c in MONEY_COLUMNS]
    + [T.StructField("exported_at", T.TimestampType())]
)
CASE_RECORD_COLUMNS = tuple(f.name for f in CASE_RECORD_SCHEMA.fields)

POPULATION_SCHEMA = T.StructType(
    [
        T.StructField("Jahr", T.IntegerType()),
        T.StructField("ID_Gemeinde", T.LongType()),
        T.StructField("Einwohnerzahl", T.LongType()),
    ]
)

LABEL_SCHEMA = T.StructType(
    [
        T.StructField("N_GemeindeNr", T.LongType()),
        T.StructField("GDENAME", T.StringType()),
    ]
)

VIEW_REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("dataset", T.StringType()),
        T.StructField("years", T.ArrayType(T.IntegerType())),
        T.StructField("municipalities", T.ArrayType(T.StringType())),
        T.StructField("case_types", T.ArrayType(T.StringType())),
        T.StructField("indicators", T.ArrayType(T.StringType())),
    ]
)

# Indicator names of the three long tables, in the order they are unpivoted.
CASELOAD_INDICATORS = ("Dossier", "Personen", "Quote", "Personen-Monate")
COST_INDICATORS = (
    "Dossier", "Personen", "PUMt", "Aufwand", "Ertrag", "Ertragsanteil",
    "Nettoaufwand", "NettoaufwandpP", "NettoaufwandpPm",
)

# Dataset keys used by saved dashboard selections and by the combined table.
DATASET_CASELOAD = "caseload"
DATASET_COSTS = "costs"
DATASET_COMPONENTS = "components"
DATASET_INDICATORS = {
    DATASET_CASELOAD: CASELOAD_INDICATORS,
    DATASET_COSTS: COST_INDICATORS,
    DATASET_COMPONENTS: COMPONENT_NAMES,
}
