SELECT * FROM user_actions WHERE action = 'cancel_order'
