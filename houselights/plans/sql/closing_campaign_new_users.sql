SELECT * FROM campaign_new_user_profiles WHERE date BETWEEN 20160816 AND 20160825
