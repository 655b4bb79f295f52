SELECT *,
       CASE WHEN revenue IS NULL OR isnan(revenue) OR discount_pct IS NULL OR isnan(discount_pct) THEN NULL
            ELSE round_even(revenue * (1 - discount_pct / 100) * 100, 0) / 100 + 0.0 END AS net_revenue
FROM order_rows
