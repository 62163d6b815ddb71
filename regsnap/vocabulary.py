"""The registry's coded values, exactly as they appear in the delivered files."""

# State of an establishment.
ACTIVE = "Actif"
CLOSED = "Fermé"

# Diffusion status: public, or restricted at the owner's request.
PUBLIC = "O"
RESTRICTED = "P"

# The two yes/no flags differ in case.
IS_HEAD_OFFICE = "oui"
IS_EMPLOYER = "Oui"

# Placeholder values: withheld by the publisher, erased on request, category not provided.
WITHHELD = "[ND]"
ERASED = "[EFFACE]"
NO_CATEGORY = "Non renseignée"

# Snapshot years: the sentinel for an unknown year, and the valid range.
UNKNOWN_YEAR = 1900
FIRST_YEAR = 1901
LAST_YEAR = 2100

# Identifier lengths in digits: legal unit (SIREN), establishment within it (NIC), both (SIRET).
SIREN_LENGTH = 9
NIC_LENGTH = 5
SIRET_LENGTH = 14

# Privacy request types.
ERASURE_REQUEST = "EFFACEMENT"
ACCESS_REQUEST = "ACCES"

# Action and statuses in the audit log.
ERASURE_ACTION = "ANONYMISATION"
ROWS_CHANGED = "SUCCES"
NOTHING_CHANGED = "PARTIEL"
