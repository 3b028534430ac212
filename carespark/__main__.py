from carespark.cli import main

main()
