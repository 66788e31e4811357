"""Business constants: default dates, status sets, thresholds and text labels.

The labels are Chinese because the shop serves Chinese users; callers may pass
their own values wherever a function takes them as a parameter.
"""

from __future__ import annotations

import datetime as _dt

# Default run date of the jobs: the last day of the order history.
DEFAULT_AS_OF = _dt.date(2026, 8, 31)

# Order statuses that count as paid revenue.
PAID_STATUSES = ("paid", "shipped", "completed")

# Behaviour types that are counted in the product funnel.
VIEW, CART, FAVORITE, CLICK = "view", "cart", "favorite", "click"

# Defaults applied when conforming raw rows.
DEFAULT_GENDER = "U"
DEFAULT_BEHAVIOR_TYPE = "view"
DEFAULT_SOURCE = "web"
FACT_DATA_SOURCE = "mysql_cdc"

# Price bands, lower bounds inclusive, highest first:
# luxury >= 5000, upper-middle >= 2000, middle >= 500, mass otherwise.
PRICE_BANDS = (("高端", 5000), ("中高端", 2000), ("中端", 500))
MASS_BAND = "大众"

# Fixed-step RFM customer types by score, highest first:
# key value >= 4, key growth >= 3, regular value >= 2, regular growth otherwise.
RFM_TYPES = (("重要价值客户", 4.0), ("重要发展客户", 3.0), ("一般价值客户", 2.0))
RFM_DEFAULT_TYPE = "一般发展客户"

# Quantile RFM segments: importance prefix (monetary high or not) and the
# recency/frequency suffixes value, growth, keep and win back.
SEGMENT_IMPORTANT, SEGMENT_REGULAR = "重要", "一般"
SEGMENT_VALUE, SEGMENT_GROWTH, SEGMENT_KEEP, SEGMENT_WINBACK = "价值", "发展", "保持", "挽留"

# Rule-based recommendation reasons: category and brand, category only,
# brand only, and the popular-item fallback.
REASON_BOTH = "您喜欢的品牌「{brand}」在「{category_1}」类目"
REASON_CATEGORY = "根据您对「{category_1}」的偏好推荐"
REASON_BRAND = "您喜欢的品牌「{brand}」推荐"
REASON_POPULAR = "热门商品推荐"

# Vector recommendation reason and the buyer profile sentence.
REASON_PROFILE = "基于用户画像的向量推荐"
PROFILE_TEMPLATE_HEAD = "喜欢购买 "
PROFILE_TEMPLATE_MID = " 类商品，偏好品牌 "

# Retrieval instruction that the BGE Chinese sentence encoders expect before a query.
BGE_QUERY_PREFIX = "为这个句子生成表示以用于检索相关文章："

# Text import: paragraph title infix, and the source, tag and author of text files.
PARAGRAPH_TITLE_INFIX = " - 段落 "
TEXT_IMPORT_SOURCE = "txt"
TEXT_IMPORT_TAG = "导入数据"
TEXT_IMPORT_AUTHOR = "batch_import"

# Document validation.
DOCUMENT_SOURCES = ("wiki", "log", "chat", "api", "manual", "txt")
DEFAULT_DOCUMENT_SOURCE = "manual"
DEFAULT_DOCUMENT_AUTHOR = "system"
MAX_CONTENT_CHARS = 5000

# Order age buckets relative to the run date: today, yesterday, last 7 days,
# last 30 days, older.
AGE_TODAY, AGE_YESTERDAY, AGE_WEEK, AGE_MONTH, AGE_OLDER = "今天", "昨天", "最近7天", "最近30天", "30天前"

# Search limits.
MAX_DOCUMENT_K = 100
MAX_PRODUCT_K = 50
MAX_SIMILAR_K = 20
MAX_QUERY_CHARS = 500
RRF_WEIGHTS = (0.7, 0.3)
RRF_C = 60

# Embedding dimension of the vector stores.
VECTOR_DIM = 64
