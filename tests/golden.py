"""A tiny hand-made landing: two accident snapshots, localities, victims and vehicles.

All values are made up for the tests. Accident 2 is revised in the second
snapshot; accident 4 has an impossible date and noisy counts; locality rows
1 and 3 are equal only after integer coercion.
"""

ACC_COLS = ["num_acidente", "data_acidente", "chv_localidade", "fase_dia", "lim_velocidade", "tp_pista", "ind_guardrail",
            "ind_cantcentral", "ind_acostamento", "qtde_acidente", "qtde_acid_com_obitos", "qtde_envolvidos",
            "qtde_feridosilesos", "qtde_obitos"]
S1 = "s1/Acidentes_DadosAbertos_20230613.csv"
S2 = "s2/Acidentes_DadosAbertos_20230712.csv"
ACCIDENTS = [
    (S1, 1, "1", "2023-01-02", "SP01", "MANHA", "60", "SIMPLES", "SIM", "NAO", "NAO", "1", "0", "2", "2", "0"),
    (S1, 2, "2", "2023-01-01", "RJ01", "NOITE", "100", "DUPLA", "NAO", "SIM", "SIM", "1", "1", "3", "2", "1"),
    (S1, 3, "3", "2023-01-02", "SP01", "MANHA", "", "SIMPLES", "DESCONHECIDO", "NAO", "NAO", "1", "0", "1", "1", "0"),
    (S1, 4, "4", "2023-02-30", "RJ01", "MANHA", "100", "SIMPLES", "SIM", "NAO", "NAO", "1", "0", "x", "NA", "0"),
    (S2, 1, "2", "2023-01-03", "SP01", "NOITE", "100", "DUPLA", "NAO", "SIM", "SIM", "1", "1", "3", "2", "1"),
]
LOC_COLS = ["chv_localidade", "ano_referencia", "mes_referencia", "regiao", "uf", "codigo_ibge", "municipio",
            "regiao_metropolitana", "qtde_habitantes", "frota_total", "frota_circulante"]
L1 = "s1/Localidade_DadosAbertos_20230613.csv"
LOCALITIES = [
    (L1, 1, "SP01", "2023", "1", "SUDESTE", "SP", "1000001", "VILA ALFA", "SIM", "1000", "500", "400"),
    (L1, 2, "RJ01", "2023", "1", "SUDESTE", "RJ", "1000002", "SÃO BETA", "NAO", "2000", "900", "700"),
    (L1, 3, "SP01", "2023", "01", "SUDESTE", "SP", "1000001", "VILA ALFA", "SIM", "1000", "500", "400"),
]
VIC_COLS = ["num_acidente", "data_acidente", "chv_localidade", "faixa_idade", "genero", "tp_envolvido", "gravidade_lesao",
            "equip_seguranca", "ind_motorista", "susp_alcool", "qtde_envolvidos", "qtde_feridosilesos", "qtde_obitos"]
V1 = "s1/Vitimas_DadosAbertos_20230613.csv"
VICTIMS = [
    (V1, 1, "1", "2023-01-02", "SP01", "18-24", "MASCULINO", "MOTORISTA", "LEVE", "CINTO", "SIM", "NAO", "2", "2", "0"),
    (V1, 2, "2", "2023-01-01", "RJ01", "25-34", "FEMININO", "PEDESTRE", "OBITO", "", "NAO", "NAO APLICAVEL", "3", "2", "1"),
    (V1, 3, "3", "2023-01-02", "SP01", "18-24", "MASCULINO", "MOTORISTA", "LEVE", "CINTO", "SIM", "NAO", "", "", ""),
]
VEH_COLS = ["num_acidente", "tipo_veiculo", "ind_veic_estrangeiro", "qtde_veiculos"]
T1 = "s1/TipoVeiculo_DadosAbertos_20230613.csv"
VEHICLES = [
    (T1, 1, "1", "MOTOCICLETA", "NAO", "1"),
    (T1, 2, "2", "AUTOMOVEL", "NAO", "2"),
    (T1, 3, "3", "AUTOMOVEL", "", "1"),
]


def schema(cols):
    return "file_path string, record_no bigint, " + ", ".join(f"{c} string" for c in cols)


def write_tables(spark, root, accidents=None, localities=None):
    """Write the golden record tables as Parquet under ``root``."""
    for name, rows, cols in (("accident_rows", accidents or ACCIDENTS, ACC_COLS),
                             ("locality_rows", localities or LOCALITIES, LOC_COLS),
                             ("victim_rows", VICTIMS, VIC_COLS), ("vehicle_rows", VEHICLES, VEH_COLS)):
        spark.createDataFrame(rows, schema(cols)).write.mode("overwrite").parquet(f"{root}/{name}.parquet")
    return root
