"""The road-accident star model: column lists of the domains, dimensions and facts.

Only this module knows the registry's Portuguese column names; the operators
are schema-generic.
"""

from __future__ import annotations

ACCIDENT_COLUMNS = (
    "num_acidente", "data_acidente", "chv_localidade", "fase_dia", "lim_velocidade", "tp_pista",
    "ind_guardrail", "ind_cantcentral", "ind_acostamento", "qtde_acidente", "qtde_acid_com_obitos",
    "qtde_envolvidos", "qtde_feridosilesos", "qtde_obitos", "hora_acidente", "tp_acidente",
    "cond_meteorologica", "km", "obs_local",
)
LOCALITY_COLUMNS = (
    "chv_localidade", "ano_referencia", "mes_referencia", "regiao", "uf", "codigo_ibge", "municipio",
    "regiao_metropolitana", "qtde_habitantes", "frota_total", "frota_circulante",
)
VICTIM_COLUMNS = (
    "num_acidente", "data_acidente", "chv_localidade", "faixa_idade", "genero", "tp_envolvido",
    "gravidade_lesao", "equip_seguranca", "ind_motorista", "susp_alcool", "qtde_envolvidos",
    "qtde_feridosilesos", "qtde_obitos",
)
VEHICLE_COLUMNS = ("num_acidente", "tipo_veiculo", "ind_veic_estrangeiro", "qtde_veiculos", "ano_fabricacao")

# Record table -> CSV file-name prefix of its domain.
DOMAIN_PREFIX = {
    "accident_rows": "Acidentes_DadosAbertos",
    "locality_rows": "Localidade_DadosAbertos",
    "victim_rows": "Vitimas_DadosAbertos",
    "vehicle_rows": "TipoVeiculo_DadosAbertos",
}
DOMAIN_COLUMNS = {
    "accident_rows": ACCIDENT_COLUMNS,
    "locality_rows": LOCALITY_COLUMNS,
    "victim_rows": VICTIM_COLUMNS,
    "vehicle_rows": VEHICLE_COLUMNS,
}

ROAD_ATTRIBUTES = ("fase_dia", "lim_velocidade", "tp_pista", "ind_guardrail", "ind_cantcentral", "ind_acostamento")
VICTIM_ATTRIBUTES = (
    "faixa_idade", "genero", "tp_envolvido", "gravidade_lesao", "equip_seguranca", "ind_motorista", "susp_alcool",
)
VEHICLE_ATTRIBUTES = ("tipo_veiculo", "ind_veic_estrangeiro")

# Locality columns coerced to integers before the distinct, with their bit width.
LOCALITY_INTEGERS = {
    "ano_referencia": 32, "mes_referencia": 32, "codigo_ibge": 32,
    "qtde_habitantes": 64, "frota_total": 64, "frota_circulante": 64,
}
LOCALITY_RENAMES = {
    "chv_localidade": "localidade", "ano_referencia": "ano_ref", "mes_referencia": "mes_ref", "codigo_ibge": "cod_ibge",
}

ACCIDENT_MEASURES = ("qtde_acidente", "qtde_acid_com_obitos", "qtde_envolvidos", "qtde_feridosilesos", "qtde_obitos")

# Silver flag rules: columns normalised per domain when rules are switched on.
FLAG_COLUMNS = {
    "accident_rows": ("ind_guardrail", "ind_cantcentral", "ind_acostamento"),
    "locality_rows": ("regiao_metropolitana",),
    "victim_rows": ("ind_motorista", "susp_alcool"),
    "vehicle_rows": ("ind_veic_estrangeiro",),
}

# Gold tables: name, primary key, and declared text lengths (VARCHAR(n)) of their attributes.
DIMENSIONS = ("dim_tempo", "dim_localidade", "dim_condicao_via", "dim_vitima", "dim_tipo_veiculo")
FACTS = ("fato_acidente", "fato_vitima", "fato_veiculo_acidente")
PRIMARY_KEYS = {
    "dim_tempo": "pk_tempo",
    "dim_localidade": "pk_localidade",
    "dim_condicao_via": "pk_condicao_via",
    "dim_vitima": "pk_vitima",
    "dim_tipo_veiculo": "pk_tipo_veiculo",
    "fato_acidente": "pk_fato_acidente",
    "fato_vitima": "pk_fato_vitima",
    "fato_veiculo_acidente": "pk_fato_veiculo",
}
FOREIGN_KEYS = {
    "fato_acidente": (("pk_tempo", "dim_tempo"), ("pk_localidade", "dim_localidade"), ("pk_condicao_via", "dim_condicao_via")),
    "fato_vitima": (("pk_tempo", "dim_tempo"), ("pk_localidade", "dim_localidade"), ("pk_vitima", "dim_vitima")),
    "fato_veiculo_acidente": (("pk_tempo", "dim_tempo"), ("pk_localidade", "dim_localidade"), ("pk_tipo_veiculo", "dim_tipo_veiculo")),
}

# Declared VARCHAR lengths of the dimension attributes; other texts are VARCHAR(100).
TEXT_LENGTHS = {
    "uf": 2,
    "ind_guardrail": 20, "ind_cantcentral": 20, "ind_acostamento": 20, "ind_motorista": 20,
    "ind_veic_estrangeiro": 20, "regiao_metropolitana": 20, "genero": 20, "susp_alcool": 20,
    "dia_semana": 20,
    "lim_velocidade": 30,
    "regiao": 50, "fase_dia": 50, "tp_pista": 50, "faixa_idade": 50, "tp_envolvido": 50, "gravidade_lesao": 50,
}
DEFAULT_TEXT_LENGTH = 100

# Declared column types of the gold tables (text lengths are checked separately, see TEXT_LENGTHS).
GOLD_SCHEMAS = {
    "dim_tempo": "pk_tempo int, data date, ano int, mes int, mes_ano int, dia_semana string",
    "dim_localidade": ("pk_localidade int, localidade string, ano_ref int, mes_ref int, regiao string, uf string, "
                       "cod_ibge int, municipio string, regiao_metropolitana string, qtde_habitantes bigint, "
                       "frota_total bigint, frota_circulante bigint"),
    "dim_condicao_via": ("pk_condicao_via int, fase_dia string, lim_velocidade string, tp_pista string, "
                         "ind_guardrail string, ind_cantcentral string, ind_acostamento string"),
    "dim_vitima": ("pk_vitima int, faixa_idade string, genero string, tp_envolvido string, gravidade_lesao string, "
                   "equip_seguranca string, ind_motorista string, susp_alcool string"),
    "dim_tipo_veiculo": "pk_tipo_veiculo int, tipo_veiculo string, ind_veic_estrangeiro string",
    "fato_acidente": ("pk_fato_acidente bigint, num_acidente bigint, pk_tempo int, pk_localidade int, "
                      "pk_condicao_via int, qtde_acidente int, qtde_acid_com_obitos int, qtde_envolvidos int, "
                      "qtde_feridosilesos int, qtde_obitos int"),
    "fato_vitima": ("pk_fato_vitima bigint, num_acidente bigint, pk_tempo int, pk_localidade int, pk_vitima int, "
                    "flag_obito boolean, flag_ferido boolean"),
    "fato_veiculo_acidente": ("pk_fato_veiculo bigint, num_acidente bigint, pk_tempo int, pk_localidade int, "
                              "pk_tipo_veiculo int, qtde_veiculos int"),
}
