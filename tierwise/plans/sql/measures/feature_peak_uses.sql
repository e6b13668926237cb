SELECT feature, max(total_uses) AS max_uses_any_user FROM pair_counts GROUP BY feature
