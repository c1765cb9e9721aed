SELECT id, checking_peer, checked_peer, points_amount FROM transferred_points
