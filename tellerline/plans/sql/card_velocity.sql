SELECT id AS payment_id, card_num, recent AS recent_spend, history AS history_spend, velocity FROM velocities
