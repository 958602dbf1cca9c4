"""Schemas for every input table and for the release. Code columns are always strings."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

NOTICE_COLUMNS = (
    "data_auto",
    "nome_municipio",
    "nome_municipio_geobr",
    "codigo_municipio",
    "num_ai",
    "tipo_infracao",
    "ultima_atualizacao_relatorio",
    "uf",
    "situacao_debito",
    "tipo_auto",
    "moeda",
    "enquadramento_legal",
    "nome_razao_social",
    "cpf_cnpj",
    "valor_auto",
    "enquadramento_juridico",
)

# Natural key of a notice: rows that share it are versions of the same notice.
NOTICE_KEY = ("num_ai", "cpf_cnpj", "data_auto")

INDUSTRY_CODES = ("cnae_fiscal_principal", "cnae_fiscal_secundaria")
REGISTRY_FIELDS = ("cnpj_receita", *INDUSTRY_CODES)

ESTABLISHMENT_ID_PARTS = ("cnpj_basico", "cnpj_ordem", "cnpj_dv")
ESTABLISHMENT_ATTRIBUTES = (
    "situacao_cadastral",
    "data_situacao_cadastral",
    "data_inicio_atividade",
    *INDUSTRY_CODES,
    "cep",
    "uf",
    "municipio",
)
ESTABLISHMENT_FIELDS = (
    *ESTABLISHMENT_ID_PARTS,
    "matriz_filial",
    *ESTABLISHMENT_ATTRIBUTES,
)
ESTABLISHMENT_CONTACTS = ("nome_fantasia", "ddd_1", "telefone_1", "correio_eletronico")

HIERARCHY_DESCRIPTORS = (
    "nm_cnae",
    "cod_classe",
    "nm_classe",
    "cod_grupo",
    "nm_grupo",
    "cod_divisao",
    "nm_divisao",
    "cod_secao",
    "nm_secao",
)
HIERARCHY_FIELDS = ("cod_cnae", *HIERARCHY_DESCRIPTORS)

# Maps source columns to published names, in release column order.
RELEASE_NAMES = {
    "data_auto": "infraction_date",
    "nome_municipio": "municipality_name",
    "codigo_municipio": "municipality_code",
    "num_ai": "infraction_notice_number",
    "tipo_infracao": "infraction_type",
    "uf": "state_abbr",
    "situacao_debito": "debt_status",
    "tipo_auto": "notice_type",
    "moeda": "moeda",
    "enquadramento_legal": "legal_framework",
    "nome_razao_social": "company_name",
    "cpf_cnpj": "taxpayer_id",
    "valor_auto": "fine_amount",
    "ano": "ano",
    "cnae_fiscal_principal": "primary_cnae_code",
    "cnae_fiscal_secundaria": "secondary_cnae_codes",
    "nm_cnae": "primary_cnae_description",
    "cod_classe": "cnae_class_code",
    "nm_classe": "cnae_class_description",
    "cod_grupo": "cnae_group_code",
    "nm_grupo": "cnae_group_description",
    "cod_divisao": "cnae_division_code",
    "nm_divisao": "cnae_division_description",
    "cod_secao": "cnae_section_code",
    "nm_secao": "cnae_section_description",
    "record_id": "record_id",
}

# English names for intermediate columns that are used in record linkage but not published.
WORKING_NAMES = {
    "nome_municipio_geobr": "municipality_name_geobr",
    "ultima_atualizacao_relatorio": "report_last_update",
    "enquadramento_juridico": "legal_entity_type",
    "cnpj_original": "original_cnpj",
    "cnpj_pad": "cnpj",
    "code_muni": "geobr_municipality_code",
}

# Data types of all non-string columns.
_TYPES: dict[str, DataType] = {
    "src_order": LongType(),
    "update_id": LongType(),
    "data_auto": DateType(),
    "ultima_atualizacao_relatorio": TimestampNTZType(),
    "valor_auto": DoubleType(),
    "data_referencia": DateType(),
    "code_muni": LongType(),
    "geom": BinaryType(),
    "valid_from": DateType(),
    "units_per_real": DoubleType(),
    "year_month": LongType(),
    "price_level": DoubleType(),
    "fiscal_unit_reais": DoubleType(),
    "infraction_date": DateType(),
    "fine_amount": DoubleType(),
    "ano": IntegerType(),
}


def _build_schema(names: Iterable[str]) -> StructType:
    return StructType(
        [StructField(name, _TYPES.get(name, StringType())) for name in names]
    )


LINES = _build_schema(["src_order", "file_name", "line_text"])
RELEASE = _build_schema(RELEASE_NAMES.values())

TABLES = {
    "infractions": _build_schema(["src_order", *NOTICE_COLUMNS]),
    "infraction_updates": _build_schema(["update_id", *NOTICE_COLUMNS]),
    "registry": _build_schema(["src_order", *REGISTRY_FIELDS, "data_referencia"]),
    "registry_lines": LINES,
    "establishments": _build_schema(
        ["src_order", *ESTABLISHMENT_FIELDS, *ESTABLISHMENT_CONTACTS]
    ),
    "establishment_dump": LINES,
    "cnae_dictionary": _build_schema(["src_order", *HIERARCHY_FIELDS]),
    "cnae_lines": LINES,
    "municipalities": _build_schema(["code_muni", "name_muni", "abbrev_state", "geom"]),
    "states": _build_schema(["abbrev_state", "name_state", "geom"]),
    "currency_rates": _build_schema(
        ["src_order", "moeda", "valid_from", "units_per_real"]
    ),
    "price_index": _build_schema(["year_month", "price_level", "fiscal_unit_reais"]),
}

# The release doesn't need these columns, so they are only required by the jobs that use them.
OPTIONAL_COLUMNS = frozenset(
    {"data_referencia", "name_muni", "name_state", *ESTABLISHMENT_CONTACTS}
)
