-- The hierarchy that features are built on, unless a statement substitutes another.
SELECT * FROM product_structures
