"""Declared schemas and column orders of the tables the jobs read and write."""

from pyspark.sql import types as T

LANDED_BARS = T.StructType([
    T.StructField("date", T.StringType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("data_extracao", T.StringType()),
    T.StructField("data_particao", T.StringType()),
    T.StructField("adj_close", T.DoubleType()),
])

REVISED_BARS = T.StructType(LANDED_BARS.fields + [T.StructField("dividends", T.DoubleType())])

FEED_QUOTES = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("date", T.TimestampNTZType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("adj_close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
])

WATCHLIST = T.StructType([
    T.StructField("list_id", T.LongType()),
    T.StructField("list_name", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("added_at", T.TimestampNTZType()),
])

COMPANIES = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("company_name", T.StringType()),
    T.StructField("sector", T.StringType()),
])

ARRIVALS = T.StructType([
    T.StructField("message_id", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

# Raw bars as ingestion writes them: the feed's columns plus the three stamps.
INGESTED_BARS = T.StructType([
    T.StructField("date", T.StringType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("adj_close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("data_extracao", T.StringType()),
    T.StructField("data_particao", T.StringType()),
])

# Storage notification body; only the fields the jobs use are declared.
ARRIVAL_RECORD = T.StructType([
    T.StructField("s3", T.StructType([
        T.StructField("bucket", T.StructType([T.StructField("name", T.StringType())])),
        T.StructField("object", T.StructType([
            T.StructField("key", T.StringType()),
            T.StructField("size", T.LongType()),
        ])),
    ])),
])

LATEST_BAR_COLUMNS = ["ticker", "data_pregao", "open", "high", "low", "close", "volume",
                      "data_extracao"]

REFINED_BARS = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("data_pregao", T.DateType()),
    T.StructField("preco_abertura", T.DoubleType()),
    T.StructField("preco_fechamento", T.DoubleType()),
    T.StructField("preco_maximo", T.DoubleType()),
    T.StructField("preco_minimo", T.DoubleType()),
    T.StructField("volume_negociado", T.LongType()),
    T.StructField("media_movel_5d", T.DoubleType()),
    T.StructField("variacao_diaria_pct", T.DoubleType()),
    T.StructField("amplitude_diaria", T.DoubleType()),
    T.StructField("ano_mes", T.StringType()),
    T.StructField("media_fechamento_mes", T.DoubleType()),
    T.StructField("maximo_mes", T.DoubleType()),
    T.StructField("minimo_mes", T.DoubleType()),
    T.StructField("volume_total_mes", T.LongType()),
    T.StructField("qtd_pregoes_mes", T.LongType()),
    T.StructField("data_particao", T.StringType()),
    T.StructField("data_extracao", T.StringType()),
])
REFINED_COLUMNS = REFINED_BARS.fieldNames()
ADJUSTED_BARS = T.StructType([*REFINED_BARS.fields, T.StructField("fator_ajuste", T.DoubleType())])

MONTHLY_COLUMNS = ["ticker", "ano_mes", "media_fechamento_mes", "maximo_mes", "minimo_mes",
                   "volume_total_mes", "qtd_pregoes_mes"]
MONTHLY_SUMMARY = T.StructType([REFINED_BARS[c] for c in MONTHLY_COLUMNS])

# The 13 columns of the daily view and its CSV export, in export order.
DAILY_VIEW = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("data_pregao", T.DateType()),
    T.StructField("preco_fechamento", T.DoubleType()),
    T.StructField("preco_abertura", T.DoubleType()),
    T.StructField("preco_maximo", T.DoubleType()),
    T.StructField("preco_minimo", T.DoubleType()),
    T.StructField("volume_negociado", T.LongType()),
    T.StructField("media_movel_5d", T.DoubleType()),
    T.StructField("variacao_diaria_pct", T.DoubleType()),
    T.StructField("amplitude_diaria", T.DoubleType()),
    T.StructField("ano_mes", T.StringType()),
    T.StructField("media_fechamento_mes", T.DoubleType()),
    T.StructField("volume_total_mes", T.LongType()),
])
DAILY_VIEW_COLUMNS = DAILY_VIEW.fieldNames()

# Raw-layer partition keys, day first, as the landing layout names them.
RAW_PARTITION_KEYS = ("data_particao", "ticker")
