WITH peer_days AS (
    SELECT own.shop_id, v.trans_date, v.n_trans
    FROM shops own
    JOIN shops peer ON peer.district_id = own.district_id AND peer.shop_id <> own.shop_id
    JOIN daily_volume v ON v.shop_id = peer.shop_id
),
volumes AS (
    SELECT c.shop_id, closed_from, closed_to,
           (SELECT coalesce(sum(n_trans), 0)::BIGINT FROM daily_volume v
            WHERE v.shop_id = c.shop_id AND v.trans_date BETWEEN closed_from - 28 AND closed_from - 1) AS volume_before,
           coalesce(sum(n_trans) FILTER (p.trans_date < closed_from), 0)::BIGINT AS peer_volume_before,
           coalesce(sum(n_trans) FILTER (p.trans_date >= closed_from), 0)::BIGINT AS peer_volume_during
    FROM closures c
    LEFT JOIN peer_days p ON p.shop_id = c.shop_id AND p.trans_date BETWEEN closed_from - 28 AND closed_to
    GROUP BY c.shop_id, closed_from, closed_to
)
SELECT *, CASE WHEN peer_volume_before > 0 THEN volume_before::DOUBLE * peer_volume_during / peer_volume_before END
    AS lost_trans
FROM volumes
