-- Whole-table in-store test after the delivery and non-stop rules.
SELECT any_in_store, in_store_rows, other_rows FROM x_any_in_store
