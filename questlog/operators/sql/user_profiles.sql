SELECT * FROM user_profiles
