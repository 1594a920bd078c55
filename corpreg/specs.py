"""Table specifications, CSV dialect and shared constants of the registry.

Every registry table is described by a :class:`TableSpec`: its raw column
names in dump order, the serving name and declared width of each column, its
primary key and the file-name prefix that routes shard archives to it.
Operators take specs as arguments, so a new table needs a new spec and no new
code.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


@dataclass(frozen=True)
class Dialect:
    """How the dump's CSV members are written."""

    sep: str = ";"
    quote: str = '"'
    decimal: str = ","
    encoding: str = "ISO-8859-1"

    @property
    def python_encoding(self) -> str:
        return {"latin1": "latin-1", "ISO-8859-1": "latin-1"}.get(self.encoding, self.encoding)


REGISTRY_DIALECT = Dialect()


def spark_encoding(name: str) -> str:
    """Spark's CSV reader rejects the alias ``latin1``; map it to the charset name."""
    return {"latin1": "ISO-8859-1", "latin-1": "ISO-8859-1"}.get(name.lower(), name)


@dataclass(frozen=True)
class TableSpec:
    """One registry table: raw columns in order, serving names, widths and key."""

    name: str
    columns: tuple[str, ...]
    serving_columns: tuple[str, ...]
    widths: tuple[int | None, ...]
    key: tuple[str, ...] = ()
    serving_name: str | None = None
    numeric: tuple[str, ...] = field(default=())

    def __post_init__(self):
        if not (len(self.columns) == len(self.serving_columns) == len(self.widths)):
            raise ValueError(f"spec {self.name}: columns, serving names and widths differ in length")

    @property
    def prefix(self) -> str:
        """File-name prefix that routes an archive here: the title-cased table name."""
        return self.name.title()

    @property
    def served_as(self) -> str:
        return self.serving_name or self.name

    @property
    def schema(self) -> T.StructType:
        """All-text raw schema, in dump order."""
        return T.StructType([T.StructField(c, T.StringType(), True) for c in self.columns])

    @property
    def serving_key(self) -> tuple[str, ...]:
        pos = {c: i for i, c in enumerate(self.columns)}
        return tuple(self.serving_columns[pos[k]] for k in self.key)

    def width_of(self) -> dict[str, int]:
        """Raw column name → declared serving width, for bounded columns only."""
        return {c: w for c, w in zip(self.columns, self.widths) if w is not None}


TEXT = None  # an unbounded serving column

EMPRESAS = TableSpec(
    "empresas",
    ("cnpj_basico", "razao_social", "natureza_juridica", "qualificacao_do_responsavel",
     "capital_social", "porte_da_empresa", "ente_federativo_responsavel"),
    ("cnpj_basico", "razao_social", "natureza_juridica", "qualificacao_responsavel",
     "capital_social", "porte", "ente_federativo"),
    (8, TEXT, 10, 10, 20, 2, 255),
    key=("cnpj_basico",),
    numeric=("capital_social",),
)

ESTABELECIMENTOS = TableSpec(
    "estabelecimentos",
    ("cnpj_basico", "cnpj_ordem", "cnpj_dv", "identificador_matriz_filial", "nome_fantasia",
     "situacao_cadastral", "data_situacao_cadastral", "motivo_situacao_cadastral",
     "nome_da_cidade_no_exterior", "pais", "data_de_inicio_da_atividade", "cnae_fiscal_principal",
     "cnae_fiscal_secundaria", "tipo_de_logradouro", "logradouro", "numero", "complemento",
     "bairro", "cep", "uf", "municipio", "ddd1", "telefone1", "ddd2", "telefone2", "ddd_do_fax",
     "fax", "correio_eletronico", "situacao_especial", "data_da_situacao_especial"),
    ("cnpj_basico", "cnpj_ordem", "cnpj_dv", "matriz_filial", "nome_fantasia",
     "situacao_cadastral", "data_situacao_cadastral", "motivo_situacao", "cidade_exterior",
     "pais", "data_inicio_atividade", "cnae_principal", "cnae_secundario", "tipo_logradouro",
     "logradouro", "numero", "complemento", "bairro", "cep", "uf", "municipio", "ddd1",
     "telefone1", "ddd2", "telefone2", "ddd_fax", "fax", "email", "situacao_especial",
     "data_situacao_especial"),
    (8, 4, 2, 1, TEXT, 2, 8, 10, 255, 10, 8, 10, TEXT, 50, TEXT, 20, TEXT, 255, 10, 2, 10,
     5, 20, 5, 20, 5, 20, TEXT, TEXT, 8),
    key=("cnpj_basico", "cnpj_ordem", "cnpj_dv"),
)

SOCIOS = TableSpec(
    "socios",
    ("cnpj_basico", "identificador_de_socio", "nome_do_socio", "cnpj_ou_cpf_do_socio",
     "qualificacao_do_socio", "data_de_entrada_sociedade", "pais", "representante_legal",
     "nome_do_representante", "qualificacao_do_representante_legal", "faixa_etaria"),
    ("cnpj_basico", "tipo_socio", "nome", "documento", "qualificacao", "data_entrada", "pais",
     "representante_legal", "nome_representante", "qualificacao_representante", "faixa_etaria"),
    (8, 1, TEXT, 20, 10, 8, 10, 20, TEXT, 10, 2),
)

SIMPLES = TableSpec(
    "simples",
    ("cnpj_basico", "opcao_pelo_simples", "data_opcao_simples", "data_exclusao_simples",
     "opcao_pelo_mei", "data_opcao_mei", "data_exclusao_mei"),
    ("cnpj_basico", "opcao_simples", "data_opcao_simples", "data_exclusao_simples",
     "opcao_mei", "data_opcao_mei", "data_exclusao_mei"),
    (8, 1, 8, 8, 1, 8, 8),
    key=("cnpj_basico",),
)


def _lookup(name: str, code: str, label: str, label_name: str, label_width: int | None,
            serving_name: str | None = None) -> TableSpec:
    return TableSpec(name, (code, label), ("codigo", label_name), (10, label_width),
                     key=(code,), serving_name=serving_name)


# The dump names the two cnaes columns after other tables' columns; they hold
# the activity code and its description, and serving names correct that.
CNAES = _lookup("cnaes", "cnpj_basico", "cnae_fiscal_secundaria", "descricao", TEXT)
MOTIVOS = _lookup("motivos", "codigo_motivo", "descricao_motivo", "descricao", TEXT)
MUNICIPIOS = _lookup("municipios", "codigo_municipio", "nome_municipio", "nome", 255)
NATUREZA = _lookup("natureza", "codigo_natureza_juridica", "descricao_natureza_juridica",
                   "descricao", TEXT, serving_name="naturezas")
QUALIFICACOES = _lookup("qualificacoes", "codigo_qualificacao", "descricao_qualificacao",
                        "descricao", TEXT)
PAISES = _lookup("paises", "codigo_pais", "nome_pais", "nome", 255)

MAIN_TABLES = (EMPRESAS, ESTABELECIMENTOS, SOCIOS, SIMPLES)
LOOKUP_TABLES = (CNAES, MOTIVOS, MUNICIPIOS, NATUREZA, QUALIFICACOES, PAISES)
REGISTRY = MAIN_TABLES + LOOKUP_TABLES
SPECS = {s.name: s for s in REGISTRY}

# Tokens the dump's original CSV parser reads as missing (pandas' default
# na_values), compared exactly and case-sensitively.
DEFAULT_NULL_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

# Registration status codes and their labels; the dump ships no lookup table for them.
STATUS_LABELS = {"01": "Nula", "02": "Ativa", "03": "Suspensa", "04": "Inapta", "08": "Baixada"}

# Company size codes and labels (no lookup table in the dump). The label of
# "01" is the one the document model shows; the others follow the dump's layout.
SIZE_LABELS = {"00": "Não Informado", "01": "Micro Empresa", "03": "Empresa de Pequeno Porte",
               "05": "Demais"}

# Partner type codes and labels (no lookup table in the dump). The label of
# "2" is the one the document model shows.
PARTNER_TYPE_LABELS = {"1": "Pessoa Jurídica", "2": "Pessoa Física", "3": "Estrangeiro"}

# Trigram similarity threshold used by the fuzzy filters by default.
DEFAULT_SIMILARITY_THRESHOLD = 0.3
