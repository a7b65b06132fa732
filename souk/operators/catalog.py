"""Product catalog: nested documents, ratings and paged listings.

Children are aggregated per parent on their own (categories and reviews
never multiply each other) and joined back. Listings cut their page first
and only then build the nested parts, so the child aggregates touch just the
rows on the page.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from souk.functions.keys import newest_first, oldest_first, ranked_page
from souk.sources.tables import Tables

CATEGORY_REF = "array<struct<id:string,name:string,slug:string>>"
REVIEW_DOC = (
    "array<struct<id:string,rating:int,review:string,created_at:timestamp_ntz,"
    "user:struct<id:string,name:string>>>"
)
PRODUCT_PAGE_SIZE = 100


def empty_array(type_string: str) -> Column:
    return F.array().cast(type_string)


def category_lists(t: Tables, products: DataFrame | None = None) -> DataFrame:
    """(product_id, categories): distinct linked categories that exist, sorted by id.

    When ``products`` is given only their links are aggregated.
    """
    links = t.product_categories
    if products is not None:
        links = links.join(products.select(F.col("id").alias("product_id")), "product_id", "left_semi")
    cats = t.categories.select(
        F.col("id").alias("category_id"), F.struct("id", "name", "slug").alias("category")
    )
    return links.join(cats, "category_id").groupBy("product_id").agg(
        F.array_sort(F.collect_set("category")).alias("categories")
    )


def with_categories(t: Tables, products: DataFrame) -> DataFrame:
    """Attach each product's category array ([] when none)."""
    lists = category_lists(t, products).withColumnRenamed("product_id", "id")
    return products.join(lists, "id", "left").withColumn(
        "categories", F.coalesce("categories", empty_array(CATEGORY_REF))
    )


def review_lists(t: Tables, products: DataFrame | None = None) -> DataFrame:
    """(product_id, reviews): every review with its reviewer {id, name}, sorted by review id."""
    reviews = t.reviews
    if products is not None:
        reviews = reviews.join(products.select(F.col("id").alias("product_id")), "product_id", "left_semi")
    names = t.users.select(F.col("id").alias("user_id"), F.col("full_name").alias("user_name"))
    doc = F.struct(
        "id", "rating", "review", "created_at",
        F.struct(F.col("user_id").alias("id"), F.col("user_name").alias("name")).alias("user"),
    )
    return reviews.join(names, "user_id", "left").groupBy("product_id").agg(
        F.array_sort(F.collect_list(doc)).alias("reviews")
    )


def _stores(t: Tables) -> DataFrame:
    return t.sellers.select(F.col("id").alias("seller_id"), "store_name")


def product_documents(t: Tables, ids: DataFrame | None = None) -> DataFrame:
    """Nested product documents of any status whose seller exists; ``ids`` (column id) restricts them."""
    products = t.products
    if ids is not None:
        products = products.join(ids.select("id"), "id", "left_semi")
    products = products.join(_stores(t), "seller_id")
    reviews = review_lists(t, products if ids is not None else None).withColumnRenamed("product_id", "id")
    docs = with_categories(t, products).join(reviews, "id", "left").withColumn(
        "reviews", F.coalesce("reviews", empty_array(REVIEW_DOC))
    )
    return docs.select(
        "id", "seller_id", "name", "slug", "description", "price", "stock_quantity",
        "featured_image", "how_to_use", "status", "created_at", "updated_at", "store_name",
        "categories", "reviews",
    )


_CATEGORY_LIST_SQL = """
cat_lists AS (
  SELECT pc.product_id,
         list(struct_pack(id := c.id, name := c.name, slug := c.slug) ORDER BY c.id) AS categories
  FROM (SELECT DISTINCT product_id, category_id FROM product_categories) pc
  JOIN categories c ON c.id = pc.category_id
  GROUP BY pc.product_id
)"""

PRODUCT_DOCUMENTS_SQL = f"""
WITH {_CATEGORY_LIST_SQL},
rev_lists AS (
  SELECT r.product_id,
         list(struct_pack(id := r.id, rating := r.rating, review := r.review, created_at := r.created_at,
                          "user" := struct_pack(id := r.user_id, name := u.full_name)) ORDER BY r.id) AS reviews
  FROM reviews r LEFT JOIN users u ON u.id = r.user_id
  GROUP BY r.product_id
)
SELECT p.id, p.seller_id, p.name, p.slug, p.description, p.price, p.stock_quantity, p.featured_image,
       p.how_to_use, p.status, p.created_at, p.updated_at, s.store_name,
       coalesce(cl.categories, []) AS categories, coalesce(rl.reviews, []) AS reviews
FROM products p JOIN sellers s ON s.id = p.seller_id
LEFT JOIN cat_lists cl ON cl.product_id = p.id
LEFT JOIN rev_lists rl ON rl.product_id = p.id
"""


def admin_products(t: Tables, owner_role: str | None = "admin") -> DataFrame:
    """Products of stores whose owner has ``owner_role`` (None lifts the filter), with names and categories."""
    owners = t.users
    if owner_role is not None:
        owners = owners.where(F.col("role") == owner_role)
    owners = owners.select(F.col("id").alias("user_id"), F.col("full_name").alias("seller_name"))
    stores = t.sellers.select(F.col("id").alias("seller_id"), "user_id", "store_name").join(owners, "user_id")
    approvers = t.users.select(F.col("id").alias("approved_by"), F.col("full_name").alias("approved_by_name"))
    products = t.products.join(stores, "seller_id").join(approvers, "approved_by", "left")
    return with_categories(t, products).select(
        "id", "name", "slug", "price", "stock_quantity", "status", "created_at", "store_name",
        "seller_name", "approved_by_name", "categories",
    )


ADMIN_PRODUCTS_SQL = f"""
WITH {_CATEGORY_LIST_SQL}
SELECT p.id, p.name, p.slug, p.price, p.stock_quantity, p.status, p.created_at, s.store_name,
       u.full_name AS seller_name, a.full_name AS approved_by_name, coalesce(cl.categories, []) AS categories
FROM products p
JOIN sellers s ON s.id = p.seller_id
JOIN users u ON u.id = s.user_id AND u.role = 'admin'
LEFT JOIN users a ON a.id = p.approved_by
LEFT JOIN cat_lists cl ON cl.product_id = p.id
"""


def pending_products(t: Tables) -> DataFrame:
    """Moderation queue: pending products whose seller exists, with store name and categories."""
    products = t.products.where(F.col("status") == "pending").join(_stores(t), "seller_id")
    return with_categories(t, products).select(
        "id", "name", "slug", "price", "stock_quantity", "created_at", "seller_id", "store_name", "categories"
    )


PENDING_PRODUCTS_SQL = f"""
WITH {_CATEGORY_LIST_SQL}
SELECT p.id, p.name, p.slug, p.price, p.stock_quantity, p.created_at, p.seller_id, s.store_name,
       coalesce(cl.categories, []) AS categories
FROM products p JOIN sellers s ON s.id = p.seller_id
LEFT JOIN cat_lists cl ON cl.product_id = p.id
WHERE p.status = 'pending'
"""


def rating_of(rating_sum: Column, review_count: Column) -> Column:
    """Exact mean rounded half up to 2 places; 0.00 without reviews."""
    mean = F.round(rating_sum.cast("decimal(20,0)") / review_count.cast("decimal(20,0)"), 2)
    return F.when(review_count > 0, mean).otherwise(F.lit(0)).cast("decimal(4,2)")


def rating_totals(reviews: DataFrame) -> DataFrame:
    """(product_id, rating_sum, review_count) with partial aggregation before the shuffle."""
    return reviews.groupBy("product_id").agg(
        F.sum(F.col("rating").cast("long")).alias("rating_sum"), F.count(F.lit(1)).alias("review_count")
    )


def product_ratings(t: Tables, ids: DataFrame | None = None) -> DataFrame:
    """Average rating and review count of every product (0.00 and 0 without reviews)."""
    products = t.products.select(F.col("id").alias("product_id"))
    if ids is not None:
        products = products.join(ids.select(F.col("id").alias("product_id")), "product_id", "left_semi")
    totals = rating_totals(t.reviews)
    joined = products.join(totals, "product_id", "left")
    count = F.coalesce(F.col("review_count"), F.lit(0).cast("long"))
    return joined.select(
        "product_id",
        rating_of(F.coalesce("rating_sum", F.lit(0)), count).alias("average_rating"),
        count.alias("review_count"),
    )


PRODUCT_RATINGS_SQL = """
SELECT p.id AS product_id,
       CASE WHEN count(r.id) = 0 THEN 0.00
            ELSE round(sum(r.rating)::DECIMAL(38,0) / count(r.id)::DECIMAL(38,0), 2) END::DECIMAL(4,2)
         AS average_rating,
       count(r.id)::BIGINT AS review_count
FROM products p LEFT JOIN reviews r ON r.product_id = p.id
GROUP BY p.id
"""


def storefront(t: Tables, page=1, limit=PRODUCT_PAGE_SIZE) -> DataFrame:
    """A page of approved, in-stock products of existing sellers, newest first, with categories."""
    candidates = t.products.where(
        (F.col("status") == "approved") & (F.col("stock_quantity") > 0)
    ).join(_stores(t), "seller_id")
    page_rows = ranked_page(candidates, newest_first(), page, limit, PRODUCT_PAGE_SIZE)
    return with_categories(t, page_rows).select(
        "rank", "id", "name", "slug", "price", "stock_quantity", "created_at", "store_name", "categories"
    )


def _page_sql(base: str, columns: str, page_filter: str = "rank <= 100") -> str:
    return f"""
WITH {_CATEGORY_LIST_SQL},
ranked AS (
  SELECT *, row_number() OVER (ORDER BY created_at DESC NULLS FIRST, id) AS rank FROM ({base})
)
SELECT rank::INTEGER AS rank, {columns}, coalesce(cl.categories, []) AS categories
FROM ranked LEFT JOIN cat_lists cl ON cl.product_id = ranked.id
WHERE {page_filter}
"""


STOREFRONT_SQL = _page_sql(
    "SELECT p.*, s.store_name FROM products p JOIN sellers s ON s.id = p.seller_id "
    "WHERE p.status = 'approved' AND p.stock_quantity > 0",
    "id, name, slug, price, stock_quantity, created_at, store_name",
)


def seller_products(t: Tables, sellers: DataFrame | None = None, page=1, limit=PRODUCT_PAGE_SIZE) -> DataFrame:
    """Each seller's page of products of any status, newest first."""
    stores = t.sellers.select(F.col("id").alias("seller_id"))
    if sellers is not None:
        stores = stores.join(sellers.select("seller_id"), "seller_id", "left_semi")
    products = t.products.join(stores, "seller_id", "left_semi")
    ranked = ranked_page(products, newest_first(), page, limit, PRODUCT_PAGE_SIZE, partition=["seller_id"])
    return ranked.select(
        "seller_id", "rank", F.col("id").alias("product_id"), "name", "slug", "price",
        "stock_quantity", "status", "created_at",
    )


SELLER_PRODUCTS_SQL = """
WITH ranked AS (
  SELECT p.*, row_number() OVER (PARTITION BY p.seller_id ORDER BY p.created_at DESC NULLS FIRST, p.id) AS rank
  FROM products p WHERE p.seller_id IN (SELECT id FROM sellers)
)
SELECT seller_id, rank::INTEGER AS rank, id AS product_id, name, slug, price, stock_quantity, status, created_at
FROM ranked WHERE rank <= 100
"""

CATEGORY_SORTS = {
    "price_inc": lambda: [F.col("price").asc_nulls_last(), F.col("id")],
    "price_dec": lambda: [F.col("price").desc_nulls_first(), F.col("id")],
    "newest": lambda: newest_first(),
    "oldest": lambda: oldest_first(),
}


def category_rankings(t: Tables, slug: str | None = None, sort: str = "newest", page=1,
                      limit=PRODUCT_PAGE_SIZE) -> DataFrame:
    """Per category (or one category by slug), a page of linked products of any status and stock."""
    cats = t.categories.select(F.col("id").alias("category_id"), F.col("slug").alias("category_slug"))
    if slug is not None:
        cats = cats.where(F.col("category_slug") == slug)
    linked = (
        t.product_categories.dropDuplicates(["product_id", "category_id"])
        .join(cats, "category_id")
        .join(t.products.withColumnRenamed("id", "product_id"), "product_id")
        .withColumnRenamed("product_id", "id")
    )
    order = CATEGORY_SORTS.get(sort, CATEGORY_SORTS["newest"])()
    ranked = ranked_page(linked, order, page, limit, PRODUCT_PAGE_SIZE, partition=["category_id"])
    return ranked.select(
        "category_slug", "rank", F.col("id").alias("product_id"), "name", "price", "status",
        "stock_quantity", "created_at",
    )


CATEGORY_RANKINGS_SQL = """
WITH linked AS (
  SELECT DISTINCT c.id AS category_id, c.slug AS category_slug, p.*
  FROM product_categories pc JOIN categories c ON c.id = pc.category_id JOIN products p ON p.id = pc.product_id
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY category_id ORDER BY created_at DESC NULLS FIRST, id) AS rank FROM linked
)
SELECT category_slug, rank::INTEGER AS rank, id AS product_id, name, price, status, stock_quantity, created_at
FROM ranked WHERE rank <= 100
"""


def products_in_categories(t: Tables, slugs="skin-care,hair-care", page=1, limit=PRODUCT_PAGE_SIZE) -> DataFrame:
    """A page of approved products linked to any listed category (list or comma-separated text)."""
    wanted = slugs.split(",") if isinstance(slugs, str) else list(slugs)
    cats = t.categories.where(F.col("slug").isin(*wanted)).select(F.col("id").alias("category_id"))
    linked = t.product_categories.join(cats, "category_id", "left_semi").select(F.col("product_id").alias("id"))
    candidates = (
        t.products.where(F.col("status") == "approved")
        .join(linked, "id", "left_semi")
        .join(_stores(t), "seller_id")
    )
    page_rows = ranked_page(candidates, newest_first(), page, limit, PRODUCT_PAGE_SIZE)
    return with_categories(t, page_rows).select(
        "rank", "id", "name", "price", "stock_quantity", "created_at", "store_name", "categories"
    )


PRODUCTS_IN_CATEGORIES_SQL = _page_sql(
    "SELECT p.*, s.store_name FROM products p JOIN sellers s ON s.id = p.seller_id "
    "WHERE p.status = 'approved' AND p.id IN (SELECT pc.product_id FROM product_categories pc "
    "JOIN categories c ON c.id = pc.category_id WHERE c.slug IN ('skin-care', 'hair-care'))",
    "id, name, price, stock_quantity, created_at, store_name",
)

CHECKOUT_ITEMS = (
    "array<struct<order_id:string,product_id:string,product_name:string,"
    "product_image:struct<url:string,public_id:string>,quantity:int,unit_price:decimal(12,2),"
    "subtotal:decimal(12,2)>>"
)


def checkout_detail(t: Tables, keys: DataFrame | None = None) -> DataFrame:
    """Each checkout's header with its lines; ``keys`` (checkout_id, user_id) keeps owned checkouts only."""
    checkouts = t.checkouts
    if keys is not None:
        owned = keys.select(F.col("checkout_id").alias("id"), "user_id")
        checkouts = checkouts.join(owned, ["id", "user_id"], "left_semi")
    products = t.products.select(
        F.col("id").alias("product_id"), F.col("name").alias("product_name"),
        F.col("featured_image").alias("product_image"),
    )
    lines = t.order_lines
    if keys is not None:
        lines = lines.join(checkouts.select(F.col("id").alias("checkout_id")), "checkout_id", "left_semi")
    item = F.struct(
        F.col("id").alias("order_id"), "product_id", "product_name", "product_image",
        "quantity", "unit_price", "subtotal",
    )
    items = lines.join(products, "product_id", "left").groupBy("checkout_id").agg(
        F.array_sort(F.collect_list(item)).alias("items")
    )
    return (
        checkouts.join(items.withColumnRenamed("checkout_id", "id"), "id", "left")
        .withColumn("items", F.coalesce("items", empty_array(CHECKOUT_ITEMS)))
        .select("id", "user_id", "total_amount", "payment_status", "order_status",
                "gateway_reference", "created_at", "items")
    )


CHECKOUT_DETAIL_SQL = """
WITH items AS (
  SELECT o.checkout_id,
         list(struct_pack(order_id := o.id, product_id := o.product_id, product_name := p.name,
                          product_image := p.featured_image, quantity := o.quantity,
                          unit_price := o.unit_price, subtotal := o.subtotal) ORDER BY o.id) AS items
  FROM order_lines o LEFT JOIN products p ON p.id = o.product_id
  GROUP BY o.checkout_id
)
SELECT c.id, c.user_id, c.total_amount, c.payment_status, c.order_status, c.gateway_reference, c.created_at,
       coalesce(i.items, []) AS items
FROM checkouts c LEFT JOIN items i ON i.checkout_id = c.id
"""

CHECKOUT_PAGE_SIZE = 10


def user_checkouts(t: Tables, users: DataFrame | None = None, page=1, limit=CHECKOUT_PAGE_SIZE) -> DataFrame:
    """Each user's page of checkouts of any status, newest first."""
    checkouts = t.checkouts
    if users is not None:
        checkouts = checkouts.join(users.select("user_id"), "user_id", "left_semi")
    ranked = ranked_page(checkouts, newest_first(), page, limit, CHECKOUT_PAGE_SIZE, partition=["user_id"])
    return ranked.select(
        "user_id", "rank", F.col("id").alias("checkout_id"), "total_amount", "payment_status",
        "order_status", "created_at",
    )


USER_CHECKOUTS_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY created_at DESC NULLS FIRST, id) AS rank FROM checkouts
)
SELECT user_id, rank::INTEGER AS rank, id AS checkout_id, total_amount, payment_status, order_status, created_at
FROM ranked WHERE rank <= 10
"""


PURCHASE_ITEM = (
    "array<struct<order_id:string,product_id:string,product_name:string,"
    "product_image:struct<url:string,public_id:string>,quantity:int,unit_price:decimal(12,2),"
    "subtotal:decimal(12,2),seller:struct<id:string,store_name:string>,"
    "review:struct<id:string,rating:int,review:string,created_at:timestamp_ntz>,has_review:boolean>>"
)


def purchase_history(t: Tables, users: DataFrame | None = None) -> DataFrame:
    """One row per paid checkout with lines: header, date and its products with the buyer's own review.

    ``review`` is the buyer's review of that product, NULL (not a struct of
    NULLs) when there is none. Lines need their product and seller; products
    are sorted by line id. Checkouts are newest first by ``checkout_date``.
    """
    paid = t.checkouts.where(F.col("payment_status") == "paid")
    if users is not None:
        paid = paid.join(users.select("user_id"), "user_id", "left_semi")
    heads = paid.select(F.col("id").alias("checkout_id"), "user_id", "total_amount", "payment_status",
                        "order_status", F.col("created_at").alias("checkout_date"))
    products = t.products.select(F.col("id").alias("product_id"), F.col("name").alias("product_name"),
                                 F.col("featured_image").alias("product_image"))
    sellers = t.sellers.select(F.col("id").alias("seller_id"), "store_name")
    own = t.reviews.select(
        "user_id", "product_id",
        F.struct(F.col("id"), "rating", "review", "created_at").alias("own_review"),
    )
    lines = (
        t.order_lines.join(heads.select("checkout_id", "user_id"), "checkout_id")
        .join(own, ["user_id", "product_id"], "left").drop("user_id")
        .join(products, "product_id").repartition("checkout_id").join(sellers, "seller_id")
    )
    item = F.struct(
        F.col("id").alias("order_id"), "product_id", "product_name", "product_image", "quantity", "unit_price",
        "subtotal", F.struct(F.col("seller_id").alias("id"), "store_name").alias("seller"),
        F.col("own_review").alias("review"), F.col("own_review").isNotNull().alias("has_review"),
    )
    items = lines.groupBy("checkout_id").agg(F.array_sort(F.collect_list(item)).alias("products"))
    return heads.join(items, "checkout_id").select(
        "checkout_id", "user_id", "total_amount", "payment_status", "order_status", "checkout_date", "products"
    )


PURCHASE_HISTORY_SQL = """
WITH lines AS (
  SELECT o.checkout_id,
         struct_pack(order_id := o.id, product_id := o.product_id, product_name := p.name,
                     product_image := p.featured_image, quantity := o.quantity, unit_price := o.unit_price,
                     subtotal := o.subtotal, seller := struct_pack(id := s.id, store_name := s.store_name),
                     review := CASE WHEN r.id IS NOT NULL THEN struct_pack(id := r.id, rating := r.rating,
                                    review := r.review, created_at := r.created_at) END,
                     has_review := r.id IS NOT NULL) AS item, o.id AS oid
  FROM order_lines o JOIN checkouts c ON c.id = o.checkout_id AND c.payment_status = 'paid'
  JOIN products p ON p.id = o.product_id JOIN sellers s ON s.id = o.seller_id
  LEFT JOIN reviews r ON r.user_id = c.user_id AND r.product_id = o.product_id
)
SELECT c.id AS checkout_id, c.user_id, c.total_amount, c.payment_status, c.order_status, c.created_at AS checkout_date,
       list(l.item ORDER BY l.oid) AS products
FROM checkouts c JOIN lines l ON l.checkout_id = c.id
GROUP BY c.id, c.user_id, c.total_amount, c.payment_status, c.order_status, c.created_at
"""
