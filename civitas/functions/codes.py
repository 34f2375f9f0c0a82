"""Code lists and their decoding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NOT_INFORMED = "Não Informado"

# Clientele served by a health facility (registry column CO_CLIENTELA).
CLIENTELE = {
    "01": "Atendimento de Demanda Espontânea",
    "02": "Atendimento de Demanda Referenciada",
    "03": "Atendimento de Demanda Espontânea e Referenciada",
}

# Opening shifts of a health facility (registry column CO_TURNO_ATENDIMENTO).
SHIFTS = {
    1: "Atendimento Somente Pela Manhã",
    2: "Atendimento Somente a Tarde",
    3: "Atendimento nos Turnos da Manhã e a Tarde",
    4: "Atendimento nos Turnos da Manhã, Tarde e Noite",
    5: "Atendimento com Turnos Intermitentes",
    6: "Atendimento Contínuo de 24 Horas/Dia (Plantão: Inclui Sábados, Domingos e Feriados)",
    7: "Atendimento Somente a Noite",
}

# Bed types (the TP_LEITO code of the bed code list).
BED_TYPES = {
    1: "CIRURGICO",
    2: "CLINICO",
    3: "COMPLEMENTAR",
    4: "OBSTETRICOS",
    5: "PEDIATRICOS",
    6: "OUTRAS ESPECIALIDADES",
    7: "HOSPITAL DIA",
}

# Installation subtypes (registry column CO_SUBTIPO_INSTALACAO).
INSTALLATION_SUBTYPES = {
    1: "CENTRO CIRURGICO",
    2: "CENTRO OBSTETRICO",
    3: "UNIDADE NEONATAL",
    0: "NÃO SE APLICA",
    99: "SEM CLASSIFICAÇÃO",
}

# Installation care setting (registry column TP_INSTALACAO).
INSTALLATION_SETTINGS = {
    0: "URGENCIA/EMERGENCIA",
    1: "AMBULATORIAL",
    2: "HOSPITALAR",
}

# Public-health participation flag of equipment rows.
SUS_FLAG = {"S": "SIM", "N": "NÃO"}


def map_values(c: Column, mapping: dict, default=None, on_null=None) -> Column:
    """Decode ``c`` through a short inline code list.

    ``default`` is returned for codes not in the list and ``on_null`` for a null code; both
    default to null. Long lists belong in a dimension table joined with :func:`lookup`."""
    pairs = []
    for key, value in mapping.items():
        pairs += [F.lit(key), F.lit(value)]
    decoded = F.try_element_at(F.create_map(*pairs), c)
    if default is not None:
        decoded = F.coalesce(decoded, F.lit(default))
    return F.when(c.isNull(), F.lit(on_null).cast("string")).otherwise(decoded)
